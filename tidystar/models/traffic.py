"""Schemas for the collision feed and its target model: a collision table and seven children with cascading deletes."""

from tidystar.models.spec import (
    INGESTION_FIELDS,
    Field,
    ForeignKey,
    Model,
    Table,
    id_field,
)

TRAFFIC_CRASHES = Table(
    "traffic_crashes",
    (
        *INGESTION_FIELDS,
        Field("case_id", "bigint", required=True),
        Field("collision_datetime"),
        Field("time_cat", width=50),
        Field("collision_severity", width=50),
        Field("type_of_collision", width=100),
        Field("at_intersection"),
        Field("tb_latitude", "double"),
        Field("tb_longitude", "double"),
        Field("geocode_source", width=100),
        Field("geocode_location", width=255),
        Field("reporting_district", width=100),
        Field("beat_number", width=50),
        Field("primary_rd", width=255),
        Field("secondary_rd", width=255),
        Field("offset_distance"),
        Field("direction", width=50),
        Field("analysis_neighborhood", width=255),
        Field("supervisor_district", width=50),
        Field("police_district", width=50),
        Field("weather_1", width=100),
        Field("weather_2", width=100),
        Field("road_surface", width=100),
        Field("road_cond_1", width=100),
        Field("road_cond_2", width=100),
        Field("lighting", width=100),
        Field("control_device", width=100),
        Field("party_at_fault"),
        Field("party1_type", width=100),
        Field("party1_dir_of_travel", width=100),
        Field("party1_move_pre_acc", width=100),
        Field("party2_type", width=100),
        Field("party2_dir_of_travel", width=100),
        Field("party2_move_pre_acc", width=100),
        Field("mviv", width=100),
        Field("ped_action", width=100),
        Field("officer_id", width=50),
        Field("vz_pcf_code", width=50),
        Field("vz_pcf_group", width=100),
        Field("vz_pcf_description", width=255),
        Field("vz_pcf_link", width=255),
        Field("number_killed", "bigint"),
        Field("number_injured", "bigint"),
        Field("data_as_of", "timestamp_ntz"),
        Field("data_updated_at", "timestamp_ntz"),
        Field("data_loaded_at", "timestamp_ntz"),
    ),
)

# Target types for the columns that arrive as strings.
TYPE_OVERRIDES = {
    "collision_datetime": "timestamp_ntz",
    "at_intersection": "boolean",
    "offset_distance": "double",
    "party_at_fault": "int",
}

# Source feed columns for each child table.
CHILD_TABLE_COLUMNS = {
    "location": (
        "tb_latitude",
        "tb_longitude",
        "geocode_source",
        "geocode_location",
        "reporting_district",
        "beat_number",
        "primary_rd",
        "secondary_rd",
        "offset_distance",
        "direction",
        "analysis_neighborhood",
        "supervisor_district",
        "police_district",
    ),
    "weather": ("weather_1", "weather_2"),
    "road_condition": (
        "road_surface",
        "road_cond_1",
        "road_cond_2",
        "lighting",
        "control_device",
    ),
    "involved_parties": (
        "party_at_fault",
        "party1_type",
        "party1_dir_of_travel",
        "party1_move_pre_acc",
        "party2_type",
        "party2_dir_of_travel",
        "party2_move_pre_acc",
        "mviv",
        "ped_action",
    ),
    "violations": (
        "officer_id",
        "vz_pcf_code",
        "vz_pcf_group",
        "vz_pcf_description",
        "vz_pcf_link",
    ),
    "injury_details": ("number_killed", "number_injured"),
    "metadata": ("data_as_of", "data_updated_at", "data_loaded_at"),
}


def _resolve_fields(*names: str) -> tuple[Field, ...]:
    return tuple(
        (
            Field(name, TYPE_OVERRIDES[name])
            if name in TYPE_OVERRIDES
            else TRAFFIC_CRASHES.field(name)
        )
        for name in names
    )


# revised_at and lead_row_id identify the row's source report; later reports are compared against them.
COLLISION = Table(
    "collision",
    (
        id_field("collision_id"),
        *_resolve_fields("case_id", "collision_datetime"),
        Field("collision_date", "date"),
        Field("collision_time"),
        Field("accident_year", "int"),
        Field("day_of_week", width=20),
        *_resolve_fields(
            "time_cat", "collision_severity", "type_of_collision", "at_intersection"
        ),
        Field("point_wkt"),
        Field("revised_at", "timestamp_ntz"),
        id_field("lead_row_id"),
    ),
    ("collision_id",),
)


def _build_child_table(
    name: str, id_column: str, *extra_fields: Field, one_to_one: bool
) -> Table:
    return Table(
        name,
        (
            id_field(id_column),
            id_field("collision_id"),
            *_resolve_fields(*CHILD_TABLE_COLUMNS[name]),
            *extra_fields,
        ),
        (id_column,),
        unique=("collision_id",) if one_to_one else (),
        foreign_keys=(ForeignKey("collision_id", COLLISION.name, cascade=True),),
    )


ONE_TO_ONE_TABLES = (
    _build_child_table("location", "location_id", one_to_one=True),
    _build_child_table("weather", "weather_id", one_to_one=True),
    _build_child_table("road_condition", "road_condition_id", one_to_one=True),
    _build_child_table("injury_details", "injury_id", one_to_one=True),
    _build_child_table("metadata", "metadata_id", one_to_one=True),
)

# Parties are deduplicated on their raw values, so the original party_at_fault string is stored with the parsed value.
INVOLVED_PARTIES = _build_child_table(
    "involved_parties", "party_id", Field("party_at_fault_text"), one_to_one=False
)
VIOLATIONS = _build_child_table("violations", "violation_id", one_to_one=False)
ONE_TO_MANY_TABLES = (INVOLVED_PARTIES, VIOLATIONS)

TRAFFIC_MODEL = Model("traffic", (COLLISION, *ONE_TO_ONE_TABLES, *ONE_TO_MANY_TABLES))
