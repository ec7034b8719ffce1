"""Schema for the media habits survey feed, and its two supported header layouts."""

from collections.abc import Iterable
from dataclasses import dataclass

from tidystar.models.spec import INGESTION_FIELDS, Field, Table

SOCIAL_SURVEY = Table(
    "social_survey",
    (
        *INGESTION_FIELDS,
        Field("user_id", "bigint"),
        Field("age", "bigint"),
        Field("gender"),
        Field("country"),
        Field("daily_social_media_hrs", "double"),
        Field("daily_entertainment_hrs", "double"),
        Field("platforms_used", "bigint"),
        Field("primary_platform"),
        Field("daily_messaging_hrs", "double"),
        Field("daily_video_hrs", "double"),
        Field("daily_gaming_hrs", "double"),
        Field("occupation"),
        Field("marital_status"),
        Field("monthly_income_usd", "double"),
        Field("device_type"),
        Field("internet_speed_mbps", "double"),
        Field("subscription_platforms", "bigint"),
        Field("sleep_hrs", "double"),
        Field("physical_activity_hrs", "double"),
        Field("reading_hrs", "double"),
        Field("work_study_hrs", "double"),
        Field("screen_hrs", "double"),
        Field("notifications_daily", "bigint"),
        Field("daily_music_hrs", "double"),
        Field("preferred_content_type"),
        Field("primary_goal"),
        Field("entertainment_platform"),
        Field("online_communities_hrs", "double"),
        Field("fatigue_level", "bigint"),
        Field("news_hrs", "double"),
        Field("ad_interaction_count", "bigint"),
        Field("educational_hrs", "double"),
        Field("parental_status"),
        Field("tech_savviness_level", "bigint"),
        Field("entertainment_device"),
        Field("data_plan"),
        Field("wellbeing_awareness"),
        Field("sleep_quality", "bigint"),
        Field("isolation_feeling", "bigint"),
        Field("monthly_entertainment_usd", "double"),
    ),
)

# Codes for the known genders, countries and platforms. Ids are assigned in this order, starting at 1.
GENDER_CODES = {"Male": "M", "Female": "F", "Other": "O"}
COUNTRY_CODES = {
    "United States": "US",
    "Canada": "CA",
    "United Kingdom": "GB",
    "Australia": "AU",
    "India": "IN",
}
PLATFORM_CODES = {
    "Facebook": 1001,
    "Instagram": 1002,
    "Twitter": 1003,
    "TikTok": 1004,
    "YouTube": 1005,
}


@dataclass(frozen=True)
class ColumnLayout:
    """Input and output column names for cleaning and normalization. All other columns pass through."""

    age: str = "age"
    gender: str = "gender"
    country: str = "country"
    platform: str = "primary_platform"
    age_group: str = "age_group"
    gender_code: str = "gender_code"
    gender_id: str = "gender_id"
    gender_name: str = "gender"
    age_group_id: str = "age_group_id"
    age_group_name: str = "age_group"
    country_id: str = "country_id"
    country_name: str = "country_name"
    country_code: str = "country_code"
    platform_id: str = "platform_id"
    platform_name: str = "platform_name"
    platform_code: str = "platform_code"

    @property
    def sources(self) -> tuple[str, ...]:
        """The source columns that the star schema replaces with dimension ids."""
        return self.age, self.gender, self.country, self.platform


FEED_LAYOUT = ColumnLayout()

# The headers that data providers use, and the column names they expect in their outputs.
SENDER_LAYOUT = ColumnLayout(
    age="Age",
    gender="Gender",
    country="Country",
    platform="Primary Platform",
    age_group="Age Group",
    gender_code="GenderCode",
    gender_id="GenderID",
    gender_name="GenderDescription",
    age_group_id="AgeGroupID",
    age_group_name="AgeGroupName",
    country_id="CountryID",
    country_name="CountryName",
    country_code="CountryCode",
    platform_id="PlatformID",
    platform_name="PlatformName",
    platform_code="PlatformCode",
)


def detect_layout(columns: Iterable[str]) -> ColumnLayout:
    """Return the layout with the most source columns present in ``columns``."""
    names = set(columns)
    return max(
        FEED_LAYOUT,
        SENDER_LAYOUT,
        key=lambda layout: len(names.intersection(layout.sources)),
    )
