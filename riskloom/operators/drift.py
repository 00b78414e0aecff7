"""How far the answers in scoring requests have moved from the applicants' details.

Both sides become counts of values per field.  Fields with numbers are compared by
the largest gap between their cumulative shares, the others by half the sum of the
gaps between the shares of their levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.encoding import occupation_level
from riskloom.functions.years import age_years, employed_years, sentinel_to_zero
from riskloom.operators.ranking import running_sums, value_bucket

NUMBER_FIELDS = ["age", "children", "family_members", "income", "employed_years"]
LEVEL_FIELDS = ["gender", "own_car", "own_realty", "income_type", "education_type", "family_status", "housing_type",
                "occupation_type", "work_phone", "phone", "email"]


def applicant_answers(applicants: DataFrame) -> DataFrame:
    """Applicant rows as the answers that the form would hold."""
    numbers = {"age": age_years("DAYS_BIRTH"), "children": F.col("CNT_CHILDREN"), "family_members": F.col("CNT_FAM_MEMBERS"),
               "income": F.col("AMT_INCOME_TOTAL"), "employed_years": sentinel_to_zero(employed_years("DAYS_EMPLOYED"))}
    levels = {"gender": "CODE_GENDER", "own_car": "FLAG_OWN_CAR", "own_realty": "FLAG_OWN_REALTY", "income_type": "NAME_INCOME_TYPE",
              "education_type": "NAME_EDUCATION_TYPE", "family_status": "NAME_FAMILY_STATUS", "housing_type": "NAME_HOUSING_TYPE"}
    flags = {"work_phone": "FLAG_WORK_PHONE", "phone": "FLAG_PHONE", "email": "FLAG_EMAIL"}
    return applicants.select(
        *[c.cast("double").alias(f) for f, c in numbers.items()], *[F.col(c).alias(f) for f, c in levels.items()],
        occupation_level("OCCUPATION_TYPE").alias("occupation_type"), *[F.when(F.col(c) == 1, "Y").otherwise("N").alias(f) for f, c in flags.items()])


def _counted(answers: DataFrame, by: list[str]) -> DataFrame:
    """``by``, field, value or level, and ``n``."""
    numbers = answers.select(*by, *[F.col(f).cast("double").alias(f) for f in NUMBER_FIELDS]).unpivot(by, NUMBER_FIELDS, "field", "value")
    levels = answers.select(*by, *LEVEL_FIELDS).unpivot(by, LEVEL_FIELDS, "field", "level")
    return numbers.unionByName(levels, allowMissingColumns=True).groupBy(*by, "field", "value", "level").agg(F.count("*").alias("n"))


def input_drift(requests: DataFrame, applicants: DataFrame) -> DataFrame:
    """(month, field, n_requests, distance) for every ``month`` of ``requests``.

    ``requests`` has a month and the form's fields, ``applicants`` the same fields
    (see ``applicant_answers``).  The applicants are counted once; only these
    counts are repeated for each month.
    """
    new = _counted(requests, ["month"]).withColumn("known", F.lit(0).cast("long"))
    months = requests.select(F.collect_set("month")).scalar()
    known = _counted(applicants, []).select(F.explode(months).alias("month"), "field", "value", "level", F.lit(0).cast("long").alias("n"), F.col("n").alias("known"))
    counts = new.unionByName(known).groupBy("month", "field", "value", "level").agg(F.sum("n").alias("n"), F.sum("known").alias("known"))
    totals = counts.groupBy("month", "field").agg(F.sum("n").alias("n_requests"), F.sum("known").alias("n_known"))
    gap = F.abs(F.col("n") / F.col("n_requests") - F.try_divide("known", "n_known"))
    summed = running_sums(counts.where(F.col("field").isin(NUMBER_FIELDS) & F.col("value").isNotNull()).drop("level"), ["n", "known"],
                          "value", value_bucket(F.col("value")), ["month", "field"])
    largest = summed.join(totals, ["month", "field"]).groupBy("month", "field", "n_requests").agg(F.max(gap).alias("distance"))
    levels = counts.where(F.col("field").isin(LEVEL_FIELDS)).join(totals, ["month", "field"])
    return largest.unionByName(levels.groupBy("month", "field", "n_requests").agg((F.sum(gap) / 2).alias("distance")))
