"""Scalar SQL UDFs. Spark inlines them, so they add no call overhead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from millrace.functions.names import quote_qualified_name, sql_text


@dataclass(frozen=True)
class SqlFunction:
    """A typed SQL UDF that can be called from queries and inspected with ``DESCRIBE FUNCTION``."""

    name: str
    parameters: str
    returns: str
    body: str
    comment: str

    def register(self, spark: SparkSession, database: str) -> str:
        """Create or replace the UDF as a persistent function in ``database`` and return its qualified name."""
        qualified_name = quote_qualified_name(f"{database}.{self.name}")
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {qualified_name}({self.parameters}) RETURNS {self.returns} "
            f"COMMENT {sql_text(self.comment)} RETURN {self.body}"
        )
        return qualified_name


def random_boolean(name: str, probability: float) -> SqlFunction:
    """Build a zero-argument UDF that returns true with the given probability, sampled independently per row."""
    if not 0 <= probability <= 1:
        raise ValueError(f"not a probability: {probability}")
    return SqlFunction(
        name,
        "",
        "BOOLEAN",
        f"rand() < {probability}",
        f"True with probability {probability}.",
    )


def random_integer(name: str, bound: int) -> SqlFunction:
    """Build a zero-argument UDF that returns a random integer in ``[0, bound)``."""
    return SqlFunction(
        name,
        "",
        "INT",
        f"CAST(rand() * {bound:d} AS INT)",
        f"A random integer below {bound}.",
    )
