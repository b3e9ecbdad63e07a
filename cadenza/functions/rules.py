"""Required-column and length rules as Spark expressions.

A table spec declares which columns are required and how many characters a
string column may hold.  The parquet files enforce neither, so the star
builders test these rules before a write and set the breakers aside.
Lengths count characters, a null never breaks a length rule, and nothing is
truncated.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.schemas import TableSpec


@dataclass(frozen=True)
class Rule:
    table_name: str
    column_name: str
    rule: str  # 'required' or 'max_length'
    max_length: int | None

    def broken_sql(self) -> str:
        """The rule as a SQL predicate that holds when a row breaks it."""
        c = f"`{self.column_name}`"
        if self.rule == "required":
            return f"({c} IS NULL)"
        return f"coalesce(length({c}) > {self.max_length}, false)"

    def broken(self) -> Column:
        return F.expr(self.broken_sql())

    @property
    def label(self) -> str:
        return f"{self.column_name}:{self.rule}"


def rules_of(spec: TableSpec, columns: list[str] | None = None) -> list[Rule]:
    """All rules of a table, in column order: 'required' before 'max_length' for each column."""
    out: list[Rule] = []
    for c in spec.rule_columns():
        if columns is not None and c.name not in columns:
            continue
        if c.required:
            out.append(Rule(spec.name, c.name, "required", None))
        if c.max_length is not None:
            out.append(Rule(spec.name, c.name, "max_length", c.max_length))
    return out


def passes(rules: list[Rule]) -> Column:
    """True when a row breaks none of the rules (one expression, built in one call)."""
    if not rules:
        return F.lit(True)
    return F.expr("NOT (" + " OR ".join(r.broken_sql() for r in rules) + ")")


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the labels of the rules a row breaks."""
    if not rules:
        return F.array().cast("array<string>")
    flagged = ", ".join(f"CASE WHEN {r.broken_sql()} THEN '{r.label}' END" for r in rules)
    return F.expr(f"array_compact(array({flagged}))")
