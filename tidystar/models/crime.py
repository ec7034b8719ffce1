"""Schemas for the police incident feed and its target model: incidents that reference shared locations."""

from tidystar.models.spec import (
    INGESTION_FIELDS,
    Field,
    ForeignKey,
    Model,
    Table,
    id_field,
)

CRIME_INCIDENTS = Table(
    "crime_incidents",
    (
        *INGESTION_FIELDS,
        Field("incident_num", width=50),
        Field("incident_code", width=50),
        Field("category", width=100),
        Field("description", width=255),
        Field("incident_date"),
        Field("incident_time"),
        Field("resolution", width=100),
        Field("address", width=255),
        Field("pd_district", width=100),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
)

LOCATION_KEY = ("address", "pd_district", "latitude", "longitude")

LOCATION = Table(
    "location",
    (
        id_field("location_id"),
        *CRIME_INCIDENTS.pick(*LOCATION_KEY),
        Field("location_wkt"),
    ),
    ("location_id",),
)

INCIDENT = Table(
    "incident",
    (
        id_field("incident_id"),
        *CRIME_INCIDENTS.pick(
            "incident_num", "incident_code", "category", "description"
        ),
        Field("incident_datetime", "timestamp_ntz"),
        Field("day_of_week", width=15),
        CRIME_INCIDENTS.field("resolution"),
        Field("location_id", "bigint"),
    ),
    ("incident_id",),
    unique=("incident_num",),
    foreign_keys=(ForeignKey("location_id", LOCATION.name),),
)

CRIME_MODEL = Model("crime", (LOCATION, INCIDENT))
