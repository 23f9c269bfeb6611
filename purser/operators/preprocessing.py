"""Imputation and one-hot encoding of feature columns into a classifier's feature vector."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    nullif,
    sort_array,
    when,
)

from purser.functions.values import MISSING_CATEGORY, to_category, to_flag, to_double
from purser.operators.ordered import add_row_numbers
from purser.operators.skew import skew_aware_join
from purser.schemas import Roles
from purser.sources.datasets import create_small_df
from purser.sources.scratch import materialize

# Up to this cardinality, categories are inlined as literals in the query plan; above it, they are joined.
MAX_INLINE_CATEGORIES = 500
# MLlib rejects infinities. Trees only compare values, so clamping to a very large finite one is equivalent.
MAX_INPUT_VALUE = 1e300


def impute_constant(
    df: DataFrame, columns: Sequence[str], value: str = MISSING_CATEGORY
) -> DataFrame:
    """Replace null categories with a constant."""
    return df.withColumns(
        {column: to_category(col(column), value) for column in columns}
    )


def encode_binary_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert 0/1 flags to numbers, treating null as 0."""
    return df.withColumns({column: to_flag(col(column)) for column in columns})


def impute_numbers(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN in each column with its fill value."""
    return df.withColumns(
        {
            column: coalesce(to_double(col(column)), lit(fill_value))
            for column, fill_value in fills.items()
        }
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``feature`` and ``category`` rows, replacing null with 'missing'."""
    return impute_constant(df, columns).unpivot(
        list(keep), list(columns), "feature", "category"
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        unpivot_categories(df, columns)
        .groupBy("feature", "category")
        .agg(count("*").alias("n_rows"))
    )


def count_values(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Count the rows (``n_rows``) per ``category`` and non-missing ``number`` of each ``feature`` in one pass."""
    structs = {
        name: F.struct(to_category(col(name)), lit(None)) for name in categorical
    }
    structs |= {name: F.struct(lit(None), to_double(col(name))) for name in numeric}
    value_cols = [
        struct.cast("struct<category: string, number: double>").alias(name)
        for name, struct in structs.items()
    ]
    return (
        df.select(
            *value_cols, (col(weight_col) if weight_col else lit(1)).alias("_weight")
        )
        .unpivot("_weight", [*categorical, *numeric], "feature", "value")
        .groupBy("feature", "value.category", "value.number")
        .agg(F.sum("_weight").alias("n_rows"))
        .dropna(how="all", subset=["category", "number"])
    )


def _summarize_value_counts(counts_df: DataFrame) -> dict[str, Row]:
    """Collect each feature's ``n_values`` and ``mode`` from ``count_values`` output; ties go to the smallest value."""
    mode = F.min(F.struct(-col("n_rows"), "number"))["number"]
    summary_df = counts_df.groupBy("feature").agg(
        count("*").alias("n_values"), mode.alias("mode")
    )
    return {row.feature: row for row in summary_df.collect()}


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's most frequent value, ignoring null and NaN, or None if it has no values."""
    summary = _summarize_value_counts(count_values(df, (), columns))
    return {
        column: summary[column].mode if column in summary else None
        for column in columns
    }


def impute_mode(
    df: DataFrame, columns: Sequence[str], learn_from: DataFrame
) -> DataFrame:
    """Impute missing values with each column's mode in ``learn_from``."""
    return impute_numbers(df, compute_modes(learn_from, columns))


class Preprocessor:
    """A fitted preprocessor whose entire state is the ``slots`` table, with one row per feature vector index.

    The vector has one one-hot block per categorical input, with a slot for each learned category in code
    point order, followed by one slot per numeric and binary input. An unseen category is encoded as an
    all-zero block. To save a preprocessor, store ``slots``; to load it, pass that table to the constructor.
    """

    def __init__(self, roles: Roles, slots: DataFrame):
        self.roles = roles
        self.slots = slots

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: Roles,
        weight_col: str | None = None,
        fills: Mapping[str, float] | None = None,
    ) -> "Preprocessor":
        """Learn all categories, however rare, and the fill values unless given; a column with no values gets 0."""
        counts_df = materialize(
            count_values(df, roles.categorical, roles.numeric, weight_col)
        )
        summary = _summarize_value_counts(counts_df)
        fills = fills or {
            name: summary[name].mode for name in roles.numeric if name in summary
        }
        block_sizes = [
            summary[name].n_values if name in summary else 0
            for name in roles.categorical
        ]
        *offsets, n_categories = accumulate(block_sizes, initial=0)
        offset_cases = [
            when(col("feature") == name, offset)
            for name, offset in zip(roles.categorical, offsets)
        ]
        block_offset = coalesce(*offset_cases, lit(0))
        category_slots_df = add_row_numbers(
            counts_df.dropna(subset="category"), ["feature"], ["category"], "place"
        ).select(
            (block_offset + col("place") - 1).cast("int").alias("slot"),
            "feature",
            "place",
            "category",
            "n_rows",
        )
        numeric_slots_df = create_small_df(
            df.sparkSession,
            [
                {"slot": slot, "feature": name, "fill": fills.get(name, 0.0)}
                for slot, name in enumerate(roles.numeric + roles.binary, n_categories)
            ],
            "slot int, feature string, fill double",
        )
        return cls(
            roles,
            category_slots_df.unionByName(numeric_slots_df, allowMissingColumns=True),
        )

    @property
    def vocabulary(self) -> DataFrame:
        """The learned categories, each with its ``slot`` and training row count (``n_rows``)."""
        return self.slots.dropna(subset="category").select(
            "feature", "category", "slot", "n_rows"
        )

    @property
    def n_slots(self) -> int:
        return sum(block.size for block in self._blocks.values())

    @property
    def n_categories(self) -> list[int]:
        """The number of learned categories for each categorical input."""
        return [self._blocks[name].size for name in self.roles.categorical]

    @property
    def fills(self) -> dict[str, float]:
        return {name: self._blocks[name].fill for name in self.roles.numeric}

    def describe(self, slots: Iterable[int]) -> dict[int, Row]:
        """Look up the ``feature`` and ``category`` of the given slots."""
        return {
            row.slot: row
            for row in self.slots.filter(col("slot").isin(list(slots))).collect()
        }

    def encode(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode each row as a sparse vector: the ascending ``slot_indices`` and ``slot_values`` of non-zero entries.

        ``n_unseen`` counts the row's categories that were not seen during fitting.
        """
        known_flags = {
            name: col(f"{name}_slot").isNotNull() for name in self.roles.categorical
        }
        numeric_cols = self.roles.numeric + self.roles.binary
        indices = [coalesce(col(f"{name}_slot"), lit(-1)) for name in known_flags]
        indices += [
            when(col(name) != 0, self._blocks[name].start).otherwise(-1)
            for name in numeric_cols
        ]
        values = [is_known.cast("double") for is_known in known_flags.values()] + [
            col(name) for name in numeric_cols
        ]
        return self._indexed(df).select(
            *keep,
            lit(self.n_slots).alias("n_slots"),
            array_remove(array(*indices), -1).alias("slot_indices"),
            array_remove(array(*values), 0.0).alias("slot_values"),
            sum(
                ((~is_known).cast("int") for is_known in known_flags.values()), lit(0)
            ).alias("n_unseen"),
        )

    def vectors(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode each row as an MLlib vector in the ``features`` column."""

        def build_category_index(name: str) -> Column:
            # Unseen categories map to an extra last index, which the encoder drops.
            block = self._blocks[name]
            metadata = {"ml_attr": {"type": "nominal", "num_vals": block.size + 1}}
            return coalesce(col(f"{name}_slot") - block.start, lit(block.size)).alias(
                name, metadata=metadata
            )

        categorical_cols = [
            name for name in self.roles.categorical if self._blocks[name].size
        ]
        numeric_cols = self.roles.numeric + self.roles.binary
        encoded_df = self.trainable(df).select(
            *keep, *map(build_category_index, categorical_cols), *numeric_cols
        )
        one_hot_cols = [f"{name}_block" for name in categorical_cols]
        if categorical_cols:
            encoded_df = (
                OneHotEncoder(inputCols=categorical_cols, outputCols=one_hot_cols)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"
        )
        return assembler.transform(encoded_df).select(*keep, "features")

    def trainable(self, df: DataFrame) -> DataFrame:
        """Impute, clamp numbers to a finite range, and add ``<input>_slot`` per categorical input (null if unseen)."""
        numeric_cols = self.roles.numeric + self.roles.binary
        clamped = {
            name: least(greatest(name, lit(-MAX_INPUT_VALUE)), lit(MAX_INPUT_VALUE))
            for name in numeric_cols
        }
        return self._indexed(df).withColumns(clamped)

    def _indexed(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add ``<input>_slot`` for each categorical input (null if unseen)."""
        imputed_df = impute_constant(df, self.roles.categorical)
        imputed_df = encode_binary_flags(
            impute_numbers(imputed_df, self.fills), self.roles.binary
        )
        inline_cols = [
            name
            for name in self.roles.categorical
            if self._blocks[name].size <= MAX_INLINE_CATEGORIES
        ]
        indexed_df = imputed_df.withColumns(
            {f"{name}_slot": self._inline_slot(name) for name in inline_cols}
        )
        for name in self.roles.categorical:
            if name not in inline_cols:
                block_df = self.slots.filter(col("feature") == name)
                lookup_df = materialize(
                    block_df.select(
                        col("category").alias(name), col("slot").alias(f"{name}_slot")
                    )
                )
                indexed_df = skew_aware_join(
                    indexed_df, lookup_df, [name], like=imputed_df
                )
        return indexed_df

    def _inline_slot(self, name: str) -> Column:
        block = self._blocks[name]
        position = array_position(
            lit(block.categories).cast("array<string>"), col(name)
        )
        return (nullif(position, lit(0)) + (block.start - 1)).cast("int")

    @cached_property
    def _blocks(self) -> dict[str, Row]:
        """Each input's slot range (``start``, ``size``), ``fill`` value, and ``categories`` up to the inline limit."""
        inline_category = when(col("place") <= MAX_INLINE_CATEGORIES, col("category"))
        blocks_df = self.slots.groupBy("feature").agg(
            F.min("slot").alias("start"),
            count("*").alias("size"),
            F.max("fill").alias("fill"),
            sort_array(collect_list(inline_category)).alias("categories"),
        )
        blocks = {row.feature: row for row in blocks_df.collect()}
        return {
            name: blocks.get(name, Row(start=0, size=0, fill=None, categories=[]))
            for name in self.roles.inputs
        }
