"""Reference one-hot encoding built from standard MLlib pipeline stages."""

from collections.abc import Sequence

from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)

from offblock.operators.categories import CODES


def build_one_hot_stages(numeric_cols: Sequence[str] = ()) -> list:
    """Build the encoding stages, adding an order-preserving prefix as MLlib rejects empty codes."""
    input_cols, index_cols, vector_cols = (
        [f"{code}_{step}" for code in CODES] for step in "123"
    )
    prefixed = ", ".join(
        f"'=' || {code} AS {name}" for code, name in zip(CODES, input_cols)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {prefixed} FROM __THIS__"),
        StringIndexer(
            inputCols=input_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=[*vector_cols, *numeric_cols], outputCol="features"),
    ]
