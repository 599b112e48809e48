"""Column expressions derived from a logged request's question and search ``hits``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    flatten,
    length,
    lit,
    size,
    when,
)

from lorelake.functions.arrays import null_to_empty_array, sorted_distinct
from lorelake.functions.text import is_blank

MAX_QUESTION_LENGTH = 4000


def question_fault() -> Column:
    """Return the validation error code for ``question``, or null if it is valid."""
    return when(is_blank("question"), "empty_question").when(
        length("question") > MAX_QUESTION_LENGTH, "question_too_long"
    )


def is_successful() -> Column:
    """Check whether the request's ``status`` is success."""
    return col("status") == "success"


def has_hits() -> Column:
    """Check whether the search returned any hits. Reading a single field allows nested column pruning."""
    return size(null_to_empty_array("hits.chunk_id")) > 0


def hit_chunk_ids() -> Column:
    """Return the non-null chunk ids in hit order, including duplicates."""
    return null_to_empty_array(array_compact("hits.chunk_id"))


def hit_chunk_count() -> Column:
    """Count the distinct chunks retrieved."""
    return size(
        array_except(
            null_to_empty_array("hits.chunk_id"), array(lit(None).cast("string"))
        )
    )


def hit_technology_ids() -> Column:
    """Return the sorted, distinct technology ids from the hits that ground the answer."""
    return sorted_distinct(flatten(array_compact("hits.technology_ids")))
