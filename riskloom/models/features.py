"""Raw applicant and repayment tables to the model's feature table.

Labelled applicants (first application per ID, inner-joined with the risk
label) become one numeric row each: two-valued text columns are 1/0, day
counts become years (negative tenure becomes 0), and five categorical columns
become dummy columns ``<COLUMN>_<level>``.  Levels are fitted on the labelled
applicants, sorted by code point, and the first level of each column gets no
column.  The vocabulary is the only thing that reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.encoding import BINARY_CODES, CATEGORICAL_COLUMNS, binary_encode, dummy_name, occupation_level
from riskloom.functions.years import age_years, employed_years, sentinel_to_zero
from riskloom.operators.labels import labelled_applicants
from riskloom.session import stored

# Numeric and flag columns kept from the applicant file, in table order.
PLAIN_COLUMNS = [
    "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN", "AMT_INCOME_TOTAL",
    "FLAG_MOBIL", "FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL", "CNT_FAM_MEMBERS",
]
DERIVED_COLUMNS = ["AGE_YEARS", "EMPLOYED_YEARS"]
LABEL = "TARGET"
KEY = "ID"


def categorical_levels(df: DataFrame) -> DataFrame:
    """(column_name, level): categorical values, a missing occupation as 'Unknown'."""
    cols = [F.col(c) if c != "OCCUPATION_TYPE" else occupation_level(c).alias(c) for c in CATEGORICAL_COLUMNS]
    return df.select(*cols).unpivot([], CATEGORICAL_COLUMNS, "column_name", "level")


def fit_vocabulary(labelled: DataFrame) -> DataFrame:
    """(column_name, level, position, feature_name) over labelled applicants.

    position ranks levels by code point within the column; position 1 is the
    baseline and has no feature column (feature_name null).  Ranking runs on the
    distinct levels, a table as small as the vocabulary.
    """
    levels = categorical_levels(labelled).where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    ranked = levels.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.withColumn(
        "feature_name",
        F.when(F.col("position") > 1, F.concat(F.col("column_name"), F.lit("_"), F.col("level"))),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Ordered dummy levels per categorical column (baselines excluded)."""

    levels: dict[str, list[str]]

    @classmethod
    def collect(cls, vocab: DataFrame) -> "Vocabulary":
        rows = vocab.where(F.col("position") > 1).select("column_name", "level", "position").collect()
        levels: dict[str, list[str]] = {c: [] for c in CATEGORICAL_COLUMNS}
        for r in sorted(rows, key=lambda r: (r["column_name"], r["position"])):
            levels[r["column_name"]].append(r["level"])
        return cls(levels)

    def dummy_columns(self) -> list[tuple[str, str, str]]:
        """(column, level, feature name) in feature order."""
        return [(c, lv, dummy_name(c, lv)) for c in CATEGORICAL_COLUMNS for lv in self.levels.get(c, [])]

    def to_json(self) -> dict:
        return {"levels": self.levels}

    @classmethod
    def from_json(cls, data: dict) -> "Vocabulary":
        return cls({k: list(v) for k, v in data["levels"].items()})


def feature_columns(vocab: Vocabulary) -> list[str]:
    """Model inputs in feature-table order (everything but ID and TARGET)."""
    return PLAIN_COLUMNS + DERIVED_COLUMNS + [name for _, _, name in vocab.dummy_columns()]


def table_columns(vocab: Vocabulary) -> list[str]:
    """Feature table layout: ID, plain columns, TARGET, years, dummies."""
    return [KEY] + PLAIN_COLUMNS + [LABEL] + DERIVED_COLUMNS + [name for _, _, name in vocab.dummy_columns()]


def encode_features(labelled: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One projection from labelled applicants to the feature table."""
    plain = []
    for c in PLAIN_COLUMNS:
        if c in BINARY_CODES:
            one, zero = BINARY_CODES[c]
            plain.append(binary_encode(c, one, zero).alias(c))
        else:
            plain.append(F.col(c))
    derived = [
        age_years("DAYS_BIRTH").alias("AGE_YEARS"),
        sentinel_to_zero(employed_years("DAYS_EMPLOYED")).alias("EMPLOYED_YEARS"),
    ]
    dummies = []
    for column, level, name in vocab.dummy_columns():
        value = occupation_level(column) if column == "OCCUPATION_TYPE" else F.col(column)
        dummies.append(F.coalesce(value == F.lit(level), F.lit(False)).cast("int").alias(name))
    return labelled.select(F.col(KEY), *plain[:len(PLAIN_COLUMNS)], F.col(LABEL).cast("int").alias(LABEL),
                           *derived, *dummies)


def prepare_feature_table(apps: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame, Vocabulary]:
    """(feature table, vocabulary table, collected vocabulary).

    ``apps`` must carry its file order column.  The labelled table is read
    by the vocabulary, the encoding and every pass of a learner, so it is stored.
    """
    labelled = stored(labelled_applicants(apps, history), "labelled")
    vocab_df = fit_vocabulary(labelled)
    vocab = Vocabulary.collect(vocab_df)
    return encode_features(labelled, vocab), vocab_df, vocab


def write_features(table: DataFrame, path: str) -> None:
    """Write the feature table as headered CSV (one file per partition)."""
    from riskloom.sources.csv import write_headered_csv

    write_headered_csv(table, path)


def read_features(spark, path: str) -> DataFrame:
    """Read a feature table written by ``write_features``.

    Its columns depend on the fitted vocabulary, so the layout comes from the
    header: ID is a bigint, TARGET an int and every feature a double.
    """
    from pyspark.sql import types as T

    from riskloom.sources.csv import read_headered_csv

    header = spark.read.option("header", True).csv(path).columns
    types = {KEY: T.LongType(), LABEL: T.IntegerType()}
    columns = [(c, types.get(c, T.DoubleType())) for c in header]
    return read_headered_csv(spark, path, columns, order_col=None)
