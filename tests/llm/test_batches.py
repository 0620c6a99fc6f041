import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playtide.llm.batches import WordBatch, set_default_arrow_batch_size
from playtide.session import session_setting
from tests.llm.corpora import split_words

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85\xa0aé\x00"), min_size=1))
def test_splits_words_only_on_ascii_whitespace(texts):
    words = WordBatch.of(pa.array(["sliced off", *texts])[1:])
    actual = [word.decode() for word in words.flat.to_pylist()]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_default_arrow_batch_size_applies_only_when_unset(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    with session_setting(spark, BATCH_BYTES_SETTING, 12345):
        set_default_arrow_batch_size()
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"
    set_default_arrow_batch_size()
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(4 << 20)
