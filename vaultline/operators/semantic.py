"""A small metric layer: measures over a fact, sliced and filtered by its own and its dimension's columns.

A model names a fact, the dimension it relates to (many-to-one on a key), the
measures and the attributes of either side. A metric query sends each filter to
the side that has its attribute, reduces the filtered fact to one row per join
key and own attributes, joins that to the filtered dimension and rolls up. So no
filter is applied later than it could be, and a hot key cannot skew the join.
Facts without a dimension row land in the null group of its attributes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """``value`` is summed per group, or averaged with ``mean``; without ``value``, rows are counted."""

    name: str
    value: Callable[[], Column] | None = None
    synonyms: tuple[str, ...] = ()
    mean: bool = False

    def partial(self) -> list[Column]:
        if self.value is None:
            return [F.count(F.lit(1)).alias(self.name)]
        counted = [F.count(self.value()).alias(f"_n_{self.name}")] if self.mean else []
        return [F.sum(self.value()).alias(self.name), *counted]

    def final(self) -> Column:
        if self.value is None:
            return F.coalesce(F.sum(self.name), F.lit(0)).cast("bigint").alias(self.name)
        if self.mean:
            n = F.sum(f"_n_{self.name}")
            return F.when(n > 0, F.sum(self.name) / n).alias(self.name)
        return F.sum(self.name).alias(self.name)


@dataclass(frozen=True)
class Filter:
    """An attribute compared with a value: ``=``, ``<``, ``<=``, ``>``, ``>=`` or ``in`` a list.

    Text is compared trimmed and in upper case, as attributes are returned. A
    null attribute passes no filter.
    """

    attribute: str
    operator: str
    value: object

    def on(self, column: Column) -> Column:
        def same_form(v):
            return v.strip().upper() if isinstance(v, str) else v
        if self.operator == "in":
            return column.isin([same_form(v) for v in self.value])
        value = F.lit(same_form(self.value))
        return {"=": column == value, "<": column < value, "<=": column <= value,
                ">": column > value, ">=": column >= value}[self.operator]


@dataclass
class SemanticModel:
    """``attributes`` are the dimension's, ``fact_attributes`` the fact's own."""

    fact: DataFrame
    fact_key: str
    dimension: DataFrame
    dimension_key: str
    measures: dict[str, Measure] = field(default_factory=dict)
    attributes: dict[str, Callable[[], Column]] = field(default_factory=dict)
    fact_attributes: dict[str, Callable[[], Column]] = field(default_factory=dict)

    def resolve(self, phrase: str) -> Measure:
        """Measure by name or synonym, case-insensitive."""
        p = phrase.strip().lower()
        for m in self.measures.values():
            if p == m.name.lower() or p in (s.lower() for s in m.synonyms):
                return m
        raise KeyError(phrase)


def reduced_fact(model: SemanticModel, measures: list[Measure], by: list[str],
                 where: list[Filter]) -> DataFrame:
    """Partial measures with the attributes of ``by``, one row per join key and own attributes."""
    unknown = {*by, *(f.attribute for f in where)} - {*model.attributes, *model.fact_attributes}
    if unknown:
        raise KeyError(f"unknown attributes: {sorted(unknown)}")
    facts, dimension, own = model.fact, model.dimension, model.fact_attributes
    for f in where:
        if f.attribute in own:
            facts = facts.filter(f.on(own[f.attribute]()))
        else:
            dimension = dimension.filter(f.on(model.attributes[f.attribute]()))
    partials = [p for m in measures for p in m.partial()]
    own_groups = [own[a]().alias(a) for a in by if a in own]
    attributes = [model.attributes[a]().alias(a) for a in by if a not in own]
    filtered = any(f.attribute not in own for f in where)
    if not attributes and not filtered:
        return facts.groupBy(*own_groups).agg(*partials)
    per_key = facts.groupBy(F.col(model.fact_key).alias("_key"), *own_groups).agg(*partials)
    dimension = dimension.select(F.col(model.dimension_key).alias("_key"), *attributes)
    return per_key.join(dimension, "_key", "inner" if filtered else "left")


def metric_query(model: SemanticModel, measures: list[str], by: list[str],
                 where: list[Filter] | None = None) -> DataFrame:
    """Measures of the facts that pass all filters, one row per combination of ``by``."""
    ms = [model.resolve(m) for m in measures]
    return reduced_fact(model, ms, by, where or []).groupBy(*by).agg(*[m.final() for m in ms])


def metric_table(model: SemanticModel) -> DataFrame:
    """Every measure by every single attribute and over all facts, from one pass over the fact.

    Returns metric, dimension (null: over all facts), dimension_value and answer.
    """
    ms, by = list(model.measures.values()), [*model.fact_attributes, *model.attributes]
    sets = [[F.col(a)] for a in by] + [[]]
    grouped = reduced_fact(model, ms, by, []).groupingSets(sets, *by).agg(
        *[m.final() for m in ms], *[F.grouping(a).alias(f"_without_{a}") for a in by])
    dimension = F.coalesce(*[F.when(F.col(f"_without_{a}") == 0, a) for a in by])
    value = F.coalesce(*[F.when(F.col(f"_without_{a}") == 0, F.col(a).cast("string")) for a in by])
    return grouped.select(
        dimension.alias("dimension"), value.alias("dimension_value"), F.explode(F.array(*[
            F.struct(F.lit(m.name).alias("metric"), F.col(m.name).cast("double").alias("answer"))
            for m in ms])).alias("m")).select("m.metric", "dimension", "dimension_value", "m.answer")
