"""Data quality rules for the marketplace tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from starwright.functions.logic import is_true_or_null
from starwright.functions.text import fold, is_name, is_trimmed
from starwright.functions.times import is_time, parse_time
from starwright.operators.constraints import ForeignKey
from starwright.operators.quality import (
    DIMENSIONS,
    QualityAssessment,
    AllowedValuesRule,
    QualityRules,
    UniqueRule,
    ValueRule,
    YearRangeRule,
)
from starwright.plans import marketplace as m
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig


def build_chronology_rules() -> dict[str, Column]:
    """Build rules that check an order's timestamp strings are chronological. Null or unparseable values pass."""
    purchase, approved, carrier, delivered, estimated = (
        parse_time(col(column)) for column in m.ORDER_TIME_COLUMNS
    )
    rules = {
        "approved_not_before_purchase": approved >= purchase,
        "carrier_after_purchase": carrier > purchase,
        "delivered_after_purchase": delivered > purchase,
        "estimated_after_purchase": estimated > purchase,
        "carrier_after_approved": carrier > approved,
        "delivered_after_carrier": delivered > carrier,
        "estimated_after_carrier": estimated > carrier,
    }
    return {name: is_true_or_null(rule) for name, rule in rules.items()}


def _build_label_format_rules(*columns: str) -> dict[str, Column]:
    return {
        f"{column}_lower_and_trimmed": is_true_or_null(col(column) == fold(col(column)))
        for column in columns
    }


@dataclass(frozen=True)
class QualityRuleSet:
    """Quality rules for all six tables, bound to the tables used for referential integrity checks.

    Attributes:
        load: Returns one of the six tables by name; called only for the tables that a rule needs.
        load_states: Returns the valid state codes.
    """

    load: Callable[[str], DataFrame]
    load_states: Callable[[], DataFrame]
    tuning: TuningConfig = DEFAULT_TUNING

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: str,
        tuning: TuningConfig = DEFAULT_TUNING,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> QualityRuleSet:
        """Create a rule set for ``tables``, or for those in ``source``. State codes always come from ``source``."""
        load = (
            tables.__getitem__
            if tables
            else cache(partial(m.read_table, spark, source))
        )
        return cls(load, partial(m.read_input, spark, source, "state_codes"), tuning)

    def rows(self, table: str) -> DataFrame:
        """Load a table and select the columns to assess."""
        return self.load(table).select(*m.RECONCILED_SCHEMAS[table].columns)

    def assess(
        self, table: str, dimensions: Sequence[str] = DIMENSIONS
    ) -> QualityAssessment:
        """Check one table against its rules."""
        return QualityAssessment(self.rows(table), table, self.rules(table), dimensions)

    def rules(self, table: str) -> QualityRules:
        """Return the quality rules for one table."""
        if table in m.LOCATION_COLUMNS:
            return self._address_rules(table)
        builders = {
            m.ORDER: self._order_rules,
            m.ITEM: self._item_rules,
            m.PRODUCT: self._product_rules,
            m.CATEGORY: self._category_rules,
        }
        return builders[table]()

    def _has_parent(self, foreign_key: ForeignKey) -> list[ValueRule]:
        return [
            lambda value: value != "",
            AllowedValuesRule(foreign_key.parent_keys(self.load(foreign_key.parent))),
        ]

    def _order_rules(self) -> QualityRules:
        last_year = None if self.tuning.allow_future else self.tuning.last_year
        return QualityRules(
            unique=["order_id"],
            validity={
                "customer_id": self._has_parent(m.ORDER_CUSTOMER_FK),
                **{column: [is_time] for column in m.ORDER_TIME_COLUMNS},
            },
            consistency={
                "unique_key": UniqueRule(["order_id"]),
                **build_chronology_rules(),
            },
            timeliness=YearRangeRule(
                parse_time(col(m.PURCHASE_TIME)), self.tuning.first_year, last_year
            ),
        )

    def _item_rules(self) -> QualityRules:
        return QualityRules(
            required=[
                column
                for column in m.RECONCILED_SCHEMAS[m.ITEM].columns
                if column != m.SHIPPING_LIMIT
            ],
            unique=m.ITEM_KEY,
            validity={
                **{
                    foreign_key.column: self._has_parent(foreign_key)
                    for foreign_key in m.ITEM_FOREIGN_KEYS
                },
                m.SHIPPING_LIMIT: [is_time],
                "price": [lambda price: price > 0],
                "freight_value": [lambda freight: freight >= 0],
            },
            consistency={"unique_key": UniqueRule(m.ITEM_KEY)},
        )

    def _address_rules(self, table: str) -> QualityRules:
        primary_key, (city, state) = (
            m.RECONCILED_SCHEMAS[table].primary_key,
            m.LOCATION_COLUMNS[table],
        )
        # Seller states are matched case-insensitively; customer states must be uppercase.
        state_rule = AllowedValuesRule(
            self.load_states(), upper if table == m.SELLER else None
        )
        return QualityRules(
            unique=primary_key,
            validity={city: [is_name], state: [state_rule]},
            consistency={
                "unique_key": UniqueRule(primary_key),
                "state_upper_case": is_true_or_null(col(state) == upper(state)),
                "city_trimmed": is_true_or_null(is_trimmed(col(city))),
                "state_trimmed": is_true_or_null(is_trimmed(col(state))),
            },
        )

    def _product_rules(self) -> QualityRules:
        category_rule = AllowedValuesRule(
            self.load(m.CATEGORY).select(upper(m.CATEGORY_NAME)), upper
        )
        return QualityRules(
            unique=["product_id"],
            validity={m.CATEGORY_NAME: [is_name, category_rule]},
            consistency={
                "unique_key": UniqueRule(["product_id"]),
                **_build_label_format_rules(m.CATEGORY_NAME),
            },
        )

    def _category_rules(self) -> QualityRules:
        label_columns = (m.CATEGORY_NAME, m.CATEGORY_TRANSLATION)
        return QualityRules(
            unique=label_columns,
            validity={column: [is_name] for column in label_columns},
            consistency={
                "unique_key": UniqueRule([m.CATEGORY_NAME]),
                **_build_label_format_rules(*label_columns),
            },
        )
