"""Star schemas: dimension tables with dense surrogate keys, and the fact tables that reference them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    every,
    inline,
    isnull,
    lit,
    month,
    struct,
    when,
    year,
)

from starwright.functions.logic import any_null, any_of
from starwright.operators.constraints import (
    ConstraintError,
    Field,
    ForeignKey,
    TableSchema,
)
from starwright.operators.joins import (
    lookup,
    prefilter_lookup_table,
    build_range_predicates,
    compact_join_key,
    stack,
)
from starwright.operators.numbering import add_row_numbers_by_group
from starwright.session import map_concurrently

_GROUPING_SET_ID = "_set"


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per distinct ``natural_key`` and consecutive surrogate keys from ``first_id``.

    Attributes:
        attributes: Additional columns that depend only on the natural key.
        calendar_prefix: If the key is a single timestamp, adds ``<prefix>_month`` and ``<prefix>_year``.
    """

    name: str
    natural_key: Sequence[Field]
    first_id: int
    attributes: Sequence[Field] = ()
    calendar_prefix: str | None = None

    @property
    def key_columns(self) -> list[str]:
        """The natural key column names."""
        return [field.name for field in self.natural_key]

    @property
    def described_columns(self) -> list[str]:
        """The natural key and attribute column names."""
        return [field.name for field in (*self.natural_key, *self.attributes)]

    @property
    def id_column(self) -> str:
        """The surrogate key column name, in both the dimension and the fact table."""
        return f"id_{self.natural_key[0].name}"

    @property
    def calendar_columns(self) -> list[str]:
        """The month and year column names, if this is a time dimension."""
        return (
            [f"{self.calendar_prefix}_{part}" for part in ("month", "year")]
            if self.calendar_prefix
            else []
        )

    @property
    def schema(self) -> TableSchema:
        """The stored table's columns and constraints."""
        calendar_fields = [Field(column, "int") for column in self.calendar_columns]
        return TableSchema(
            self.name,
            [
                Field(self.id_column, "bigint"),
                *self.natural_key,
                *self.attributes,
                *calendar_fields,
            ],
            primary_key=[self.id_column],
            unique=[
                self.key_columns,
                *([attribute.name] for attribute in self.attributes),
            ],
        )

    def members(self, rows: DataFrame) -> DataFrame:
        """Build the dimension rows for the non-null natural keys in ``rows``, assigning ids in key order."""
        return DimensionMembers([self], rows).of(self)


def _distinct_grouping_sets(
    rows: DataFrame,
    grouping_sets: Mapping[int, Sequence[str]],
    existing_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Compute the distinct values of several grouping sets in one pass, tagging each row with its grouping set id.

    Values in ``existing_dfs``, tagged the same way, are excluded in the same aggregation to avoid an anti-join shuffle.
    """
    columns = list(
        dict.fromkeys(
            column for set_columns in grouping_sets.values() for column in set_columns
        )
    )

    def build_struct(set_id: int) -> Column:
        fields = (
            when(lit(column in grouping_sets[set_id]), col(column)).alias(column)
            for column in columns
        )
        return struct(
            lit(set_id).alias(_GROUPING_SET_ID), *fields, lit(True).alias("_is_new")
        )

    expanded = rows.select(inline(array(*map(build_struct, grouping_sets))))
    combined = stack(
        [expanded, *(df.withColumn("_is_new", lit(False)) for df in existing_dfs)],
        fill=True,
    )
    distinct = combined.groupBy(_GROUPING_SET_ID, *columns).agg(
        every("_is_new").alias("_is_new")
    )
    return distinct.filter("_is_new").drop("_is_new")


class DimensionMembers:
    """The members of several dimensions, extracted in one pass over ``rows`` and assigned ids by one distributed sort.

    Args:
        catalogs: Source rows for dimensions that include all their members, whether or not they occur in ``rows``.
        stored: Existing dimension tables. Only new keys are assigned ids, continuing from each table's last id.
        bundles: Groups of dimensions whose distinct :meth:`combinations` are computed in the same pass.

    Attributes:
        known: A subset of each ``stored`` table with at least the members that occur in ``rows`` or in its catalog.
    """

    def __init__(
        self,
        dimensions: Sequence[Dimension],
        rows: DataFrame,
        catalogs: Mapping[str, DataFrame] | None = None,
        stored: Mapping[str, DataFrame] | None = None,
        bundles: Sequence[Sequence[Dimension]] = (),
    ) -> None:
        self._sets = [dim.described_columns for dim in dimensions] + [
            _natural_key_columns(bundle) for bundle in bundles
        ]
        sources = {dim.name: rows for dim in dimensions} | dict(catalogs or {})
        # Stored members are matched on their key alone, so dimensions with attributes can't use the shared pass.
        separate_dims = [
            dim
            for dim in dimensions
            if sources[dim.name] is not rows or (stored and dim.attributes)
        ]
        shared_pass_dims = [dim for dim in dimensions if dim not in separate_dims]
        grouping_sets = dict(enumerate(self._sets))
        for dimension in separate_dims:
            del grouping_sets[self._number(dimension)]
        first_ids, self.known = [dim.first_id for dim in dimensions], {}
        if stored:
            range_predicates = build_range_predicates(
                rows, [dim.key_columns[0] for dim in shared_pass_dims]
            )

            def prefilter_stored(dimension: Dimension) -> tuple[str, DataFrame]:
                table = stored[dimension.name]
                keys = dimension.key_columns
                if dimension in shared_pass_dims:
                    table = prefilter_lookup_table(
                        rows, table.filter(range_predicates[keys[0]]), keys
                    )
                return dimension.name, table

            self.known = dict(
                map_concurrently(rows.sparkSession, prefilter_stored, dimensions)
            )
            row_counts = map_concurrently(
                rows.sparkSession, lambda dim: stored[dim.name].count(), dimensions
            )
            first_ids = [
                first_id + row_count
                for first_id, row_count in zip(first_ids, row_counts, strict=True)
            ]
        new_members = [self._unknown(dim, sources[dim.name]) for dim in separate_dims]
        existing_dfs = [
            self._tagged(dim, self.known[dim.name])
            for dim in shared_pass_dims
            if stored
        ]
        new_members = stack(
            (
                [
                    *new_members,
                    _distinct_grouping_sets(rows, grouping_sets, existing_dfs),
                ]
                if grouping_sets
                else new_members
            ),
            fill=True,
        )
        new_members = new_members.filter(
            ~any_of(self._holds(dim) & any_null(dim.key_columns) for dim in dimensions)
        )
        self._numbered = add_row_numbers_by_group(
            new_members,
            "_id",
            _GROUPING_SET_ID,
            first_ids,
            _natural_key_columns(dimensions),
        )

    def of(self, dimension: Dimension) -> DataFrame:
        """Return the rows of one dimension table."""
        dim_df = self._numbered.filter(self._holds(dimension))
        time_column = dimension.key_columns[0]
        members = dim_df.select(
            col("_id").alias(dimension.id_column), *dimension.described_columns
        )
        return members.withColumns(
            dict(
                zip(dimension.calendar_columns, (month(time_column), year(time_column)))
            )
        )

    def combinations(self, keys: list[str]) -> DataFrame:
        """Return the distinct natural key combinations of the bundle whose key columns are ``keys``."""
        return self._numbered.filter(
            col(_GROUPING_SET_ID) == self._sets.index(keys)
        ).select(*keys)

    def _number(self, dimension: Dimension) -> int:
        return self._sets.index(dimension.described_columns)

    def _holds(self, dimension: Dimension) -> Column:
        return col(_GROUPING_SET_ID) == self._number(dimension)

    def _tagged(self, dimension: Dimension, rows: DataFrame) -> DataFrame:
        return rows.select(
            lit(self._number(dimension)).alias(_GROUPING_SET_ID),
            *dimension.described_columns,
        )

    def _unknown(self, dimension: Dimension, rows: DataFrame) -> DataFrame:
        members = self._tagged(dimension, rows).distinct()
        keys = dimension.key_columns
        return (
            lookup(members, self.known[dimension.name].select(*keys), keys, "left_anti")
            if self.known
            else members
        )


def _natural_key_columns(dimensions: Sequence[Dimension]) -> list[str]:
    return [column for dimension in dimensions for column in dimension.key_columns]


@dataclass(frozen=True)
class StarSchema:
    """A fact table keyed by the surrogate keys of its ``dimensions`` and by its ``degenerate`` dimension columns.

    Attributes:
        bundles: Groups of large dimensions whose members co-occur in many facts. A bundle is looked up once per
            distinct combination, and joined to the facts in one shuffle rather than one per dimension.
    """

    fact_name: str
    dimensions: Sequence[Dimension]
    degenerate: Sequence[Field]
    measures: Sequence[Field]
    bundles: Sequence[Sequence[Dimension]] = ()

    @property
    def grain(self) -> list[str]:
        """The natural key and degenerate dimension columns that uniquely identify a fact."""
        return [
            *_natural_key_columns(self.dimensions),
            *(field.name for field in self.degenerate),
        ]

    @property
    def fact_schema(self) -> TableSchema:
        """The fact table's columns and constraints."""
        id_fields = [
            Field(dimension.id_column, "bigint") for dimension in self.dimensions
        ]
        return TableSchema(
            self.fact_name,
            [*id_fields, *self.degenerate, *self.measures],
            primary_key=[field.name for field in (*id_fields, *self.degenerate)],
            foreign_keys=[
                ForeignKey(self.fact_name, dim.id_column, dim.name)
                for dim in self.dimensions
            ],
        )

    @property
    def schemas(self) -> list[TableSchema]:
        """The schemas of all dimensions and of the fact table."""
        return [*(dimension.schema for dimension in self.dimensions), self.fact_schema]

    def load(
        self,
        facts: DataFrame,
        save: Callable[[str, DataFrame], DataFrame],
        catalogs: Mapping[str, DataFrame] | None = None,
        stored: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Split ``facts``, which must be unique at the grain, into dimension tables and a fact table, and save them.

        The facts are scanned twice: once to extract the members of all dimensions, and once to look up surrogate keys.

        Args:
            facts: The natural key of every dimension, the degenerate columns and the measures. Extra columns
                are passed through to the fact table.
            save: Writes a table under the given name and returns the stored table.
            catalogs: Source rows for dimensions that include all their members, whether or not a fact references them.
            stored: The existing star schema tables. Only new rows are saved and returned.

        Raises:
            ConstraintError: If a fact has no matching member in a dimension.
        """
        members = DimensionMembers(
            self.dimensions, facts, catalogs, stored, self.bundles
        )

        def save_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
            return dimension.name, save(dimension.name, members.of(dimension))

        inserted = dict(
            map_concurrently(facts.sparkSession, save_dimension, self.dimensions)
        )
        dim_tables = {
            name: members.known[name].unionByName(df) if stored else df
            for name, df in inserted.items()
        }
        keyed_facts = self.with_ids(facts, dim_tables, members)
        if stored:
            keyed_facts = keyed_facts.join(
                stored[self.fact_name], list(self.fact_schema.primary_key), "left_anti"
            )
        inserted[self.fact_name] = save(self.fact_name, keyed_facts)
        self._require_ids(inserted[self.fact_name])
        return inserted

    def with_ids(
        self,
        facts: DataFrame,
        tables: Mapping[str, DataFrame],
        members: DimensionMembers | None = None,
    ) -> DataFrame:
        """Replace the natural keys in ``facts`` with surrogate keys, which are null where no member matches.

        Passing the ``members`` of these facts saves one scan per bundle, and lets the joins use a single compact
        join key instead of the bundle's columns.
        """
        extra_columns = [
            column
            for column in facts.columns
            if column not in {*self.grain, *self.fact_schema.columns}
        ]
        keyed_facts = self._attach(
            facts,
            tables,
            self.dimensions,
            lambda dimension: dimension.key_columns,
            members,
        )
        return keyed_facts.select(*self.fact_schema.columns, *extra_columns)

    def joined(
        self, tables: Mapping[str, DataFrame], *dimensions: Dimension
    ) -> DataFrame:
        """Join the fact table to the given dimensions."""
        return self._attach(
            tables[self.fact_name],
            tables,
            dimensions,
            lambda dimension: [dimension.id_column],
        )

    def _attach(
        self,
        facts: DataFrame,
        tables: Mapping[str, DataFrame],
        dimensions: Sequence[Dimension],
        get_join_keys: Callable[[Dimension], list[str]],
        members: DimensionMembers | None = None,
    ) -> DataFrame:
        def join_dimensions(rows: DataFrame, dims: Sequence[Dimension]) -> DataFrame:
            for dimension in dims:
                rows = lookup(rows, tables[dimension.name], get_join_keys(dimension))
            return rows

        bundles = [
            [dim for dim in bundle if dim in dimensions] for bundle in self.bundles
        ]
        bundles = [bundle for bundle in bundles if len(bundle) > 1]
        bundle_lookups = []
        for index, bundle in enumerate(bundles):
            keys = [key for dimension in bundle for key in get_join_keys(dimension)]
            if members:
                combinations = members.combinations(keys)
                key_name = f"_bundle_{index}"
                join_key = compact_join_key(combinations)
                facts = facts.withColumn(key_name, join_key).drop(*keys)
                bundle_lookups.append(
                    (
                        join_dimensions(
                            combinations.withColumn(key_name, join_key), bundle
                        ),
                        [key_name],
                    )
                )
            else:
                bundle_lookups.append(
                    (join_dimensions(facts.select(*keys).distinct(), bundle), keys)
                )
        joined_df = join_dimensions(
            facts,
            [dim for dim in dimensions if not any(dim in bundle for bundle in bundles)],
        )
        for combinations, keys in bundle_lookups:
            joined_df = lookup(joined_df, combinations, keys, nulls_match=True)
        return joined_df

    def _require_ids(self, facts: DataFrame) -> None:
        id_columns = [dimension.id_column for dimension in self.dimensions]
        # The filter is pushed down to the files' null count statistics, so no rows are read from a valid table.
        null_counts = (
            facts.filter(any_null(id_columns))
            .agg(*(count_if(isnull(column)) for column in id_columns))
            .first()
        )
        violations = [
            f"{self.fact_name}.{dimension.id_column} references {dimension.name}: {count} unresolved"
            for dimension, count in zip(self.dimensions, null_counts)
            if count
        ]
        if violations:
            raise ConstraintError("; ".join(violations))
