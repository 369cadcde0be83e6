"""Data test definitions, and a runner that evaluates all of a model's row tests in one pass."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators.keyed import union_all
from ledgerloom.quality.checks import freshness, sequence_gaps
from ledgerloom.session import ModelPool
from ledgerloom.sources.literals import literal_rows
from ledgerloom.storage.scratch import checkpoint

_WHOLE_ROW = "_whole_row"
_OBSERVATION_COUNTS_SCHEMA = """
    model string, test_name string, evidence string, allowed int, per_row boolean,
    occurrences bigint"""


@dataclass(frozen=True)
class RowTest:
    """A test that fails when more than `allowed` rows match `suspect` with the same `evidence`.

    `suspect` is a SQL predicate and `evidence` is a SQL expression that returns a JSON string.
    """

    name: str
    suspect: str
    evidence: str = _WHOLE_ROW
    allowed: int = 0


@dataclass(frozen=True)
class TableTest:
    """A test that needs a separate scan. `failing` takes a DataFrame and the current time.

    It requires the rows written in the last `span_hours`, or all rows if `span_hours` is None.
    """

    name: str
    failing: Callable[[DataFrame, datetime], DataFrame]
    span_hours: int | None


DataTest = RowTest | TableTest


def not_null(*columns: str, where: str = "true") -> list[RowTest]:
    """Build one test per column that fails for every row where the column is null."""
    return [
        RowTest(f"not_null_{column}", f"{column} IS NULL AND ({where})")
        for column in columns
    ]


def unique(column: str, name: str = "unique") -> RowTest:
    """Build a test that fails for every duplicated non-null value."""
    return RowTest(
        name, f"{column} IS NOT NULL", f"to_json(struct({column}))", allowed=1
    )


def unique_combination(*columns: str) -> RowTest:
    """Build a test that fails for every duplicated combination of values."""
    evidence_expr = f"to_json(struct({', '.join(columns)}))"
    return RowTest("unique_combination", "true", evidence_expr, allowed=1)


def accepted_values(column: str, values: Collection[str]) -> RowTest:
    """Build a test that fails for every distinct non-null value not in `values`."""
    is_invalid = f"{column} NOT IN ({', '.join(map(repr, values))})"
    return RowTest("accepted_values", is_invalid, f"to_json(struct({column}))")


def accepted_range(column: str, min_value: int) -> RowTest:
    """Build a test that fails for every row with a value below `min_value`."""
    return RowTest("accepted_range", f"{column} < {min_value}")


def recency(column: str, max_age_hours: int) -> TableTest:
    """Build a test that fails once if `column` has no timestamp within the last `max_age_hours`."""

    def check_freshness(df: DataFrame, as_of: datetime) -> DataFrame:
        return freshness(df, column, max_age_hours, as_of).filter("NOT is_fresh")

    # Rows are filtered by write date, so extend the lookback window by one day.
    return TableTest("recency", check_freshness, span_hours=max_age_hours + 24)


def sequential(column: str, settle: timedelta) -> TableTest:
    """Build a test that fails for every sequence gap in rows effective more than `settle` ago."""

    def find_gaps(df: DataFrame, as_of: datetime) -> DataFrame:
        eligible_rows = df.filter(
            F.col("effective_at") < timestamp_literal(as_of - settle)
        )
        return sequence_gaps(eligible_rows, [], column)

    return TableTest("sequential_values", find_gaps, span_hours=None)


@dataclass(frozen=True)
class ValidationReport:
    """The outcome of a test run.

    `results` has model, test_name, checked_rows, failures and passed for every test.
    `failing_rows` has model, test_name, the JSON `evidence` and its number of `occurrences`.
    """

    results: DataFrame
    failing_rows: DataFrame

    @cached_property
    def passed(self) -> bool:
        """Whether every test passed."""
        return self.failing_rows.isEmpty()


def run_tests(
    spark: SparkSession,
    tests: Mapping[str, Sequence[DataTest]],
    read_model: Callable[[str], DataFrame],
    as_of: datetime,
    history_of: Callable[[str, int | None], DataFrame] | None = None,
) -> ValidationReport:
    """Run the tests for each model. A failing test does not stop the others.

    If `read_model` returns only recent rows, `history_of` supplies the rows for each table test's
    own lookback window.
    """

    def count_observations(model: str) -> DataFrame:
        df = read_model(model)
        observations = [
            _observe_rows(
                df, [test for test in tests[model] if isinstance(test, RowTest)]
            )
        ]
        for test in tests[model]:
            if isinstance(test, TableTest):
                input_df = history_of(model, test.span_hours) if history_of else df
                observations.append(
                    _observe_failures(test.name, test.failing(input_df, as_of))
                )
        return checkpoint(
            union_all(observations)
            .groupBy(
                F.lit(model).alias("model"),
                "test_name",
                "evidence",
                "allowed",
                "per_row",
            )
            .agg(F.count("*").alias("occurrences"))
            .filter("occurrences > allowed")
        )

    with ModelPool(spark) as pool:
        counts = union_all(
            [
                literal_rows(spark, [], _OBSERVATION_COUNTS_SCHEMA),
                *pool.map(count_observations, tests),
            ]
        )
    failing_rows = counts.filter("test_name IS NOT NULL").drop("allowed", "per_row")
    return ValidationReport(_results(tests, counts), failing_rows)


def _observation_expr(
    test_name: str, evidence_expr: str, max_occurrences: int = 0
) -> str:
    return f"""named_struct(
        'test_name', string({test_name}), 'evidence', string({evidence_expr}),
        'allowed', {max_occurrences}, 'per_row', {evidence_expr == _WHOLE_ROW})"""


def _observe_rows(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Emit an observation per row and matching test, plus one with a null name to count the row."""
    needs_whole_row = " OR ".join(
        f"({test.suspect})" for test in tests if test.evidence == _WHOLE_ROW
    )
    observation_exprs = [_observation_expr("NULL", "NULL")] + [
        f"if({test.suspect}, {_observation_expr(repr(test.name), test.evidence, test.allowed)}, NULL)"
        for test in tests
    ]
    return (
        df.selectExpr(
            "*",
            f"if({needs_whole_row or 'false'}, to_json(struct(*)), NULL) AS {_WHOLE_ROW}",
        )
        .selectExpr(f"inline(array({', '.join(observation_exprs)}))")
        .filter("allowed IS NOT NULL")
    )


def _observe_failures(test_name: str, failing_rows: DataFrame) -> DataFrame:
    return failing_rows.selectExpr(f"to_json(struct(*)) AS {_WHOLE_ROW}").selectExpr(
        f"inline(array({_observation_expr(repr(test_name), _WHOLE_ROW)}))"
    )


def _results(tests: Mapping[str, Sequence[DataTest]], counts: DataFrame) -> DataFrame:
    test_keys = [
        {"model": model, "test_name": test.name}
        for model in tests
        for test in tests[model]
    ]
    declared_tests = literal_rows(
        counts.sparkSession, test_keys, "model string, test_name string"
    )
    row_counts = counts.filter("test_name IS NULL").selectExpr(
        "model", "occurrences AS checked_rows"
    )
    failure_counts = counts.groupBy("model", "test_name").agg(
        F.expr("sum(if(per_row, occurrences, 1)) AS failures")
    )
    return (
        declared_tests.join(row_counts, "model", "left")
        .join(failure_counts, ["model", "test_name"], "left")
        .fillna(0, ["checked_rows", "failures"])
        .withColumn("passed", F.col("failures") == 0)
    )
