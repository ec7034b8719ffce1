"""Schemas for the parking meter feed and its target model: a meter table with four dimensions on natural keys."""

from tidystar.models.spec import (
    INGESTION_FIELDS,
    Field,
    ForeignKey,
    Model,
    Table,
    id_field,
)

METER_INVENTORY = Table(
    "meter_inventory",
    (
        *INGESTION_FIELDS,
        Field("objectid", "bigint", required=True),
        Field("pm_district_id", "bigint"),
        Field("blockface_id", "bigint"),
        Field("active_meter_flag", width=1),
        Field("reason_code", width=50),
        Field("smart_meter_flag", width=50),
        Field("meter_type", width=10),
        Field("meter_vendor", width=255),
        Field("meter_model", width=255),
        Field("cap_color", width=50),
        Field("pco_beat", width=50),
        Field("parking_space_id", "bigint"),
        Field("old_rate_area", width=50),
        Field("street_id", "bigint"),
        Field("street_name", width=255, required=True),
        Field("street_num"),
        Field("parity_digit_position", width=50),
        Field("street_seg_ctrln_id", "bigint"),
        Field("orientation", width=50),
        Field("longitude", "double"),
        Field("latitude", "double"),
        Field("legislation_ref", width=255),
        Field("post_id", width=255),
        Field("legislation_dt", width=50),
        Field("work_order", width=50),
        Field("meter_comments"),
        Field("collection_route", width=50),
        Field("collection_subroute", width=50),
        Field("pmr_route", width=50),
        Field("ms_pay_station_id", width=50),
        Field("nfc_key", width=50),
        Field("spt_code", width=50),
        Field("collection_route_desc", width=255),
        Field("collection_subroute_desc", width=255),
        Field("shape", width=255),
        Field("data_as_of", "timestamp_ntz"),
        Field("ms_space_num", "bigint"),
        Field("data_loaded_at", "timestamp_ntz"),
        Field("analysis_neighborhood", width=255),
        Field("supervisor_district", width=50),
        Field("sensor_flag", width=10),
        Field("on_offstreet_type", width=50),
        Field("osp_id", "bigint"),
        Field("jurisdiction", width=255),
    ),
)

STREET_ATTRIBUTES = ("street_name", "street_seg_ctrln_id", "orientation")

STREETS = Table(
    "streets",
    (id_field("street_id"), *METER_INVENTORY.pick(*STREET_ATTRIBUTES)),
    ("street_id",),
)

DISTRICT = Table(
    "parking_management_district",
    (id_field("pm_district_id"), Field("district_name", width=255)),
    ("pm_district_id",),
)

PARKING_SPACE = Table(
    "parking_space",
    (
        id_field("parking_space_id"),
        Field("location_description", width=255),
        Field("space_type", width=50),
    ),
    ("parking_space_id",),
)

OFF_STREET_PARKING = Table(
    "off_street_parking",
    (id_field("osp_id"), Field("name", width=255), Field("location", width=255)),
    ("osp_id",),
)

DIMENSIONS = (STREETS, DISTRICT, PARKING_SPACE, OFF_STREET_PARKING)

PARKING_METER = Table(
    "parking_meter",
    tuple(
        Field(name, "int") if name == "street_num" else METER_INVENTORY.field(name)
        for name in METER_INVENTORY.data_columns
    ),
    ("objectid",),
    foreign_keys=tuple(
        ForeignKey(dimension.primary_key[0], dimension.name) for dimension in DIMENSIONS
    ),
)

PARKING_MODEL = Model("parking", (*DIMENSIONS, PARKING_METER))
