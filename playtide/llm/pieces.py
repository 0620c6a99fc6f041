"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtide.llm.batches import map_chunks
from playtide.llm.corpus import text_or_empty

ID_TYPE = np.dtype("<u4")
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that a byte-level vocabulary maps to their own code points. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, with token ids encoded as little-endian uint32.
    Only a document's first piece can be shorter than ``capacity``. The ids match the output of the
    ``tokenizers`` library without added special tokens. The tokenizer file is read on the
    submitting machine.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows produce
    duplicate pieces, and a null ``doc_id`` stays null. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tiktoken_vocab = _to_tiktoken_vocab(json.loads(tokenizer_json))

    def init_task() -> Callable[[pa.Array], pa.Array]:
        encode = _build_encoder(tokenizer_json, tiktoken_vocab)

        def encode_and_split(text: str) -> list[dict]:
            ids = np.append(encode(text), end_id).astype(ID_TYPE)
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            spans = zip([0, *ends[:-1]], ends, strict=True)
            return [
                {"start": start, "ids": ids[start:end].tobytes()}
                for start, end in spans
            ]

        arrow_type = pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())]))
        return lambda texts: pa.array(
            [encode_and_split(text) for text in texts.to_pylist()], arrow_type
        )

    pieces = map_chunks(
        init_task,
        "ARRAY<STRUCT<start: BIGINT, ids: BINARY>>",
        F.make_valid_utf8(text_or_empty(docs)),
    )
    return (
        docs.select("doc_id", pieces.alias("pieces"))
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, cut)")
        .selectExpr(
            "doc_id",
            "piece",
            "cut.start",
            f"length(cut.ids) DIV {ID_TYPE.itemsize} AS length",
            "cut.ids",
        )
    )


def _build_encoder(
    tokenizer_json: str, tiktoken_vocab: dict | None
) -> Callable[[str], np.ndarray]:
    """Build an encoder that uses ``tiktoken`` (four times as fast) when it gives the same ids."""
    fast_encoder = tiktoken_vocab and tiktoken.Encoding(
        "byte-level", pat_str=_BYTE_LEVEL_SPLIT, **tiktoken_vocab
    )

    @cache
    def get_fallback_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(text: str) -> np.ndarray:
        if fast_encoder:
            # tiktoken's regex engine fails on a run of about a million whitespace characters.
            with suppress(ValueError):
                return fast_encoder.encode_to_numpy(text, allowed_special="all")
        return np.array(
            get_fallback_tokenizer().encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    return encode


def _to_tiktoken_vocab(config: dict) -> dict | None:
    """Convert a tokenizer config to a ``tiktoken`` vocabulary.

    Returns None unless the tokenizer is plain byte-level BPE with ids in merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex") is False,
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None

    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }
    vocab = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (
        merged != sorted(set(merged), key=vocab.get)
        or not char_to_byte.keys() <= vocab.keys()
    ):
        return None
    return {
        "mergeable_ranks": {
            bytes(map(char_to_byte.get, t)): vocab[t] for t in [*char_to_byte, *merged]
        },
        "special_tokens": {token["content"]: token["id"] for token in added_tokens},
    }
