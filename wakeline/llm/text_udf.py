"""Apply an Arrow UDF to a text column with bounded memory use."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wakeline.llm.arrays import slice_texts


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_columns: Column
) -> Column:
    """Apply `func` to Arrow arrays of `text` and `other_columns`, a few megabytes of complete texts at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in slice_texts(columns[0])
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)(text, *other_columns)
