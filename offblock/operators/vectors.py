"""Build and inspect the ``features`` vector column used by MLlib classifiers."""

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    struct,
    transform,
    unwrap_udt,
    when,
)

from offblock.operators.categories import Dictionaries, index_column

FEATURES = "features"


def with_one_hot_vectors(
    df: DataFrame, dictionaries: Dictionaries, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a feature vector of one-hot encoded categories followed by the numeric columns.

    Each one-hot block is as wide as its dictionary. Unseen values are encoded as all zeros.
    """
    encoded = _as_nominal(
        dictionaries.encode(df, unseen="keep"), dictionaries, extra_levels=1
    )
    features = [feature for feature, size in dictionaries.sizes.items() if size > 0]
    one_hot_cols = [f"_{feature}_block" for feature in features]
    if features:
        # dropLast removes the extra level reserved for unseen values.
        encoder = OneHotEncoder(
            inputCols=[index_column(feature) for feature in features],
            outputCols=one_hot_cols,
            dropLast=True,
        )
        encoded = encoder.fit(encoded).transform(encoded)
    return _assemble(encoded, [*one_hot_cols, *numeric_cols]).drop(*one_hot_cols)


def with_indexed_vectors(
    df: DataFrame, dictionaries: Dictionaries, numeric_cols: Sequence[str]
) -> DataFrame:
    """Add a feature vector of category indices followed by the numeric columns.

    The indices are marked as nominal so tree models treat them as categorical. Rows with an
    unseen value are dropped.
    """
    encoded = _as_nominal(
        dictionaries.encode(df, unseen="skip"), dictionaries, extra_levels=0
    )
    return _assemble(encoded, [*map(index_column, dictionaries.sizes), *numeric_cols])


def _as_nominal(
    encoded: DataFrame, dictionaries: Dictionaries, extra_levels: int
) -> DataFrame:
    """Add nominal metadata to the index columns. MLlib only honours it on double columns."""
    nominal_cols = {}
    for feature, size in dictionaries.sizes.items():
        name = index_column(feature)
        ml_attr = {"type": "nominal", "name": name, "num_vals": size + extra_levels}
        nominal_cols[name] = (
            col(name).cast("double").alias(name, metadata={"ml_attr": ml_attr})
        )
    return encoded.select(*(nominal_cols.get(name, name) for name in encoded.columns))


def _assemble(df: DataFrame, columns: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol=FEATURES).transform(df)


def unpack_vectors(vectors: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Unpack vectors into one named column per slot."""
    unpacked = vectors.select(key, vector_to_array(FEATURES).alias("slots"))
    return unpacked.select(
        key, *(col("slots")[i].alias(name) for i, name in enumerate(names))
    )


def vector_width(vector: Column) -> Column:
    """Return the length of a sparse or dense vector."""
    fields = unwrap_udt(vector)
    return coalesce(fields["size"], F.size(fields["values"]))


def nonzero_entries(vector: Column) -> Column:
    """Return the non-zero entries as an array of (``slot``, ``value``), without densifying."""
    fields = unwrap_udt(vector)

    def to_entry(value: Column, i: Column) -> Column:
        return struct(
            coalesce(fields["indices"][i], i).alias("slot"), value.alias("value")
        )

    return F.filter(
        transform(fields["values"], to_entry), lambda entry: entry["value"] != 0
    )


def one_hot_slots(
    vectors: DataFrame, key: str, dictionaries: Dictionaries
) -> DataFrame:
    """Return each vector's ``width`` and the active slot of each one-hot block (null if none)."""
    vector = col(FEATURES)
    active_slots = vectors.select(
        key,
        vector_width(vector).alias("width"),
        nonzero_entries(vector)["slot"].alias("ones"),
    )
    candidates = [get("ones", i) for i in range(len(dictionaries.sizes))]
    slot_cols, offset = [], 0
    for feature, size in dictionaries.sizes.items():
        in_block = [
            when(slot.between(offset, offset + size - 1), slot) for slot in candidates
        ]
        slot_cols.append(coalesce(*in_block).alias(f"{feature}_slot"))
        offset += size
    return active_slots.select(key, "width", *slot_cols)
