"""LLM training data preparation: filtering, deduplication, counting and sequence packing.

The rest of the library does not depend on this package. See its ``README.md`` for usage.
"""

from playtide.session import register_module_by_value

register_module_by_value(__name__)
