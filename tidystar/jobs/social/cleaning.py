"""Clean survey responses by adding an age group and a gender code. No rows are dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidystar.functions.codes import bucket_label, decode
from tidystar.jobs.audit.trail import Clock, utc_now
from tidystar.jobs.cleaning import clean_file
from tidystar.models.social import GENDER_CODES, SOCIAL_SURVEY, detect_layout
from tidystar.operators.columns import require_columns
from tidystar.sources.csv import strict_cast_sql
from tidystar.sources.store import TableStore

CATEGORY = "SocialMedia"


def age_group(age: Column) -> Column:
    """Return the five-year age bucket, from ``'0-4'`` to ``'95-99'``, or null if the age is out of range."""
    return bucket_label(age, start=0, stop=100, width=5)


def clean_answers(answers: DataFrame) -> DataFrame:
    """Clean responses in either the feed or the source header layout. A non-numeric age string fails the job."""
    layout = detect_layout(answers.columns)
    require_columns(answers, [layout.age, layout.gender])
    age_is_string = dict(answers.dtypes)[layout.age] == "string"
    age = (
        expr(strict_cast_sql(layout.age, "double"))
        if age_is_string
        else col(layout.age)
    )
    return answers.withColumns(
        {
            layout.age_group: age_group(age),
            layout.gender_code: decode(layout.gender, GENDER_CODES),
        }
    )


def clean_answer_file(
    spark: SparkSession,
    source: str,
    audit: TableStore,
    category: str = CATEGORY,
    clock: Clock = utc_now,
) -> DataFrame:
    """Clean a raw survey CSV, write it to the clean zone, audit the run and return the written rows."""
    return clean_file(
        spark,
        source,
        category,
        audit,
        SOCIAL_SURVEY.types,
        clean_answers,
        keeps_rows=True,
        clock=clock,
    )
