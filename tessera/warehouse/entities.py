"""Declarations of the nine warehouse entities.

Every entity follows one pattern: landed text rows are checked (reject rules), typed
(strict or safe casts), and reduced to one clean row per business key. The declaration
says which columns, which casts, which key, which columns keep the key's first value and
which columns the Type 2 dimension tracks; the machinery lives in ``clean`` and ``dims``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions import parse as P
from tessera.warehouse.enrich import enrich_location_columns

LINEAGE = ["_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts"]


@dataclass(frozen=True)
class DimSpec:
    """How an entity's Type 2 dimension is named and what it tracks."""

    hk: str
    tracked: tuple[str, ...]
    start: str = "eff_start_date"
    end: str = "eff_end_date"
    current: str = "is_current"


@dataclass(frozen=True)
class Entity:
    name: str
    stage_table: str
    stage_columns: tuple[str, ...]
    # (clean name, stage column, "long" | "text") for each key part; the first is "the key".
    key: tuple[tuple[str, str, str], ...]
    # Clean non-key columns in output order, each built by a function of no arguments
    # returning a Column over the stage row.
    columns: tuple[tuple[str, Callable[[], Column]], ...]
    modified: str  # clean column holding the parsed modified time
    sk: str
    first: tuple[str, ...] = ()  # clean columns taken from the key's first row
    strict: tuple[Callable[[], Column], ...] = ()  # conditions that must hold, else the row is a 'bad value'
    with_file_name: bool = True
    dim: DimSpec | None = None
    tags: dict[str, str] = field(default_factory=dict)

    @property
    def key_names(self) -> list[str]:
        return [k[0] for k in self.key]

    @property
    def column_names(self) -> list[str]:
        return [c[0] for c in self.columns]

    def key_exprs(self) -> list[Column]:
        out = []
        for name, src, kind in self.key:
            e = P.to_long(src) if kind == "long" else F.trim(F.col(src))
            out.append(e.alias(name))
        return out

    def column_exprs(self) -> list[Column]:
        return [fn().alias(name) for name, fn in self.columns]

    def strict_ok(self) -> Column:
        ok = F.lit(True)
        for cond in self.strict:
            ok = ok & F.coalesce(cond(), F.lit(False))
        return ok

    def key_ok(self) -> Column:
        return P.is_whole_number(self.key[0][1])

    def extra_keys_ok(self) -> Column:
        ok = F.lit(True)
        for _, src, kind in self.key[1:]:
            if kind == "long":
                ok = ok & P.is_whole_number(src)
        return ok


def _c(name):
    return lambda: F.col(name)


def _long(name):
    return lambda: P.to_long(name)


def _dec(name, p, s):
    return lambda: P.to_decimal(name, p, s)


def _ts(name, fmt):
    return lambda: P.to_timestamp_ntz(name, fmt)


def _trim(name):
    return lambda: F.trim(F.col(name))


def _strict_ts(name, fmt):
    return lambda: P.matches_timestamp(name, fmt)


def _strict_long(name):
    return lambda: P.is_whole_number(name)


def _strict_num(name):
    return lambda: F.col(name).isNull() | P.is_number(name)


def _loc(field_name):
    return lambda: enrich_location_columns(F.col("state"), F.col("city"))[field_name]


LOCATION = Entity(
    name="location",
    stage_table="stg_location",
    stage_columns=("locationid", "city", "state", "zipcode", "activeflag", "createddate", "modifieddate"),
    key=(("location_id", "locationid", "long"),),
    columns=(
        ("city", _c("city")),
        ("state", _loc("state")),
        ("state_code", _loc("state_code")),
        ("is_union_territory", _loc("is_union_territory")),
        ("capital_city_flag", _loc("capital_city_flag")),
        ("city_tier", _loc("city_tier")),
        ("zip_code", _c("zipcode")),
        ("active_flag", _c("activeflag")),
        ("created_ts", lambda: P.to_timestamp_tz("createddate", P.TS_SECONDS)),
        ("modified_ts", lambda: P.to_timestamp_tz("modifieddate", P.TS_SECONDS)),
    ),
    modified="modified_ts",
    sk="location_sk",
    first=("created_ts",),
    strict=(_strict_ts("createddate", P.TS_SECONDS), _strict_ts("modifieddate", P.TS_SECONDS)),
    with_file_name=False,
    dim=DimSpec(
        hk="location_hk",
        tracked=("city", "state", "state_code", "is_union_territory", "capital_city_flag", "city_tier",
                 "zip_code", "active_flag"),
        start="eff_start_dt", end="eff_end_dt", current="current_flag",
    ),
)

RESTAURANT = Entity(
    name="restaurant",
    stage_table="stg_restaurant",
    stage_columns=("restaurantid", "name", "cuisinetype", "pricing_for_2", "restaurant_phone", "operatinghours",
                   "locationid", "activeflag", "openstatus", "locality", "restaurant_address", "latitude",
                   "longitude", "createddate", "modifieddate"),
    key=(("restaurant_id", "restaurantid", "long"),),
    columns=(
        ("name", _c("name")),
        ("cuisine_type", _c("cuisinetype")),
        ("pricing_for_two", _dec("pricing_for_2", 10, 2)),
        ("restaurant_phone", _c("restaurant_phone")),
        ("operating_hours", _c("operatinghours")),
        ("location_id_fk", _long("locationid")),
        ("active_flag", _c("activeflag")),
        ("open_status", _c("openstatus")),
        ("locality", _c("locality")),
        ("restaurant_address", _c("restaurant_address")),
        ("latitude", _dec("latitude", 9, 6)),
        ("longitude", _dec("longitude", 9, 6)),
        ("created_dt", _ts("createddate", P.TS_MICROS)),
        ("modified_dt", _ts("modifieddate", P.TS_MICROS)),
    ),
    modified="modified_dt",
    sk="restaurant_sk",
    dim=DimSpec(
        hk="restaurant_hk",
        tracked=("name", "cuisine_type", "pricing_for_two", "restaurant_phone", "operating_hours", "location_id_fk",
                 "active_flag", "open_status", "locality", "restaurant_address", "latitude", "longitude"),
    ),
    tags={"restaurant_phone": "SENSITIVE"},
)

CUSTOMER = Entity(
    name="customer",
    stage_table="stg_customer",
    stage_columns=("customerid", "name", "mobile", "email", "loginbyusing", "gender", "dob", "anniversary",
                   "preferences", "createddate", "modifieddate"),
    key=(("customer_id", "customerid", "text"),),
    columns=(
        ("name", _c("name")),
        ("mobile", _c("mobile")),
        ("email", _c("email")),
        ("login_by_using", _c("loginbyusing")),
        ("gender", _c("gender")),
        ("dob", lambda: P.to_date("dob")),
        ("anniversary", lambda: P.to_date("anniversary")),
        ("preferences", _c("preferences")),
        ("created_dt", _ts("createddate", P.TS_ISO_MICROS)),
        ("modified_dt", _ts("modifieddate", P.TS_ISO_MICROS)),
    ),
    modified="modified_dt",
    sk="customer_sk",
    dim=DimSpec(
        hk="customer_hk",
        tracked=("name", "mobile", "email", "login_by_using", "gender", "dob", "anniversary", "preferences"),
    ),
    tags={"mobile": "PII", "gender": "PII", "dob": "PII", "email": "EMAIL"},
)

ADDRESS = Entity(
    name="address",
    stage_table="stg_address",
    stage_columns=("addressid", "customerid", "flatno", "houseno", "floor", "building", "landmark", "locality",
                   "city", "state", "pincode", "coordinates", "primaryflag", "addresstype", "createddate",
                   "modifieddate"),
    key=(("address_id", "addressid", "long"),),
    columns=(
        ("customer_id_fk", _long("customerid")),
        ("flat_no", _c("flatno")),
        ("house_no", _c("houseno")),
        ("floor", _c("floor")),
        ("building", _c("building")),
        ("landmark", _c("landmark")),
        ("locality", _c("locality")),
        ("city", _c("city")),
        ("state", _c("state")),
        ("pincode", _c("pincode")),
        ("coordinates", _c("coordinates")),
        ("primary_flag", _c("primaryflag")),
        ("address_type", _c("addresstype")),
        ("created_date", _ts("createddate", P.TS_ISO_SECONDS)),
        ("modified_date", _ts("modifieddate", P.TS_ISO_SECONDS)),
    ),
    modified="modified_date",
    sk="address_sk",
    first=("customer_id_fk",),
    strict=(_strict_long("customerid"),),
    dim=DimSpec(
        hk="customer_address_hk",
        tracked=("customer_id_fk", "flat_no", "house_no", "floor", "building", "landmark", "locality", "city",
                 "state", "pincode", "coordinates", "primary_flag", "address_type"),
    ),
)

MENU = Entity(
    name="menu",
    stage_table="stg_menu",
    stage_columns=("menuid", "restaurantid", "itemname", "description", "price", "category", "availability",
                   "itemtype", "createddate", "modifieddate"),
    key=(("menu_id", "menuid", "long"),),
    columns=(
        ("restaurant_id_fk", _long("restaurantid")),
        ("item_name", _trim("itemname")),
        ("description", _trim("description")),
        ("price", _dec("price", 10, 2)),
        ("category", _trim("category")),
        ("availability", lambda: P.to_flag("availability")),
        ("item_type", _trim("itemtype")),
        ("created_dt", _ts("createddate", P.TS_MICROS)),
        ("modified_dt", _ts("modifieddate", P.TS_MICROS)),
    ),
    modified="modified_dt",
    sk="menu_sk",
    dim=DimSpec(
        hk="menu_dim_key",
        tracked=("restaurant_id_fk", "item_name", "description", "price", "category", "availability", "item_type"),
    ),
    tags={"price": "PRICE"},
)

DELIVERY_AGENT = Entity(
    name="delivery_agent",
    stage_table="stg_delivery_agent",
    stage_columns=("deliveryagentid", "name", "phone", "vehicletype", "locationid", "status", "gender", "rating",
                   "createddate", "modifieddate"),
    key=(("delivery_agent_id", "deliveryagentid", "long"),),
    columns=(
        ("name", _c("name")),
        ("phone", _c("phone")),
        ("vehicle_type", _c("vehicletype")),
        ("location_id_fk", _long("locationid")),
        ("status", _c("status")),
        ("gender", _c("gender")),
        ("rating", _dec("rating", 4, 2)),
        ("created_dt", _ts("createddate", P.TS_MICROS)),
        ("modified_dt", _ts("modifieddate", P.TS_MICROS)),
    ),
    modified="modified_dt",
    sk="delivery_agent_sk",
    first=("name",),
    dim=DimSpec(
        hk="delivery_agent_hk",
        tracked=("name", "phone", "vehicle_type", "location_id_fk", "status", "gender", "rating"),
    ),
)

ORDERS = Entity(
    name="orders",
    stage_table="stg_orders",
    stage_columns=("orderid", "customerid", "restaurantid", "orderdate", "totalamount", "status", "paymentmethod",
                   "createddate", "modifieddate"),
    key=(("order_id", "orderid", "long"),),
    columns=(
        ("customer_id_fk", _long("customerid")),
        ("restaurant_id_fk", _long("restaurantid")),
        ("order_date", _ts("orderdate", P.TS_MICROS)),
        ("total_amount", _dec("totalamount", 10, 2)),
        ("status", _c("status")),
        ("payment_method", _c("paymentmethod")),
        ("created_dt", _ts("createddate", P.TS_MICROS)),
        ("modified_dt", _ts("modifieddate", P.TS_MICROS)),
    ),
    modified="modified_dt",
    sk="order_sk",
    first=("customer_id_fk", "restaurant_id_fk", "order_date", "created_dt"),
)

ORDER_ITEM = Entity(
    name="order_item",
    stage_table="stg_order_item",
    stage_columns=("orderitemid", "orderid", "menuid", "quantity", "price", "subtotal", "createddate",
                   "modifieddate"),
    key=(("order_item_id", "orderitemid", "long"), ("order_id_fk", "orderid", "long"),
         ("menu_id_fk", "menuid", "long")),
    columns=(
        ("quantity", _dec("quantity", 10, 2)),
        ("price", _dec("price", 10, 2)),
        ("subtotal", _dec("subtotal", 10, 2)),
        ("created_dt", _ts("createddate", P.TS_MICROS)),
        ("modified_dt", _ts("modifieddate", P.TS_MICROS)),
    ),
    modified="modified_dt",
    sk="order_item_sk",
    strict=(_strict_num("quantity"), _strict_num("price"), _strict_num("subtotal"),
            _strict_ts("createddate", P.TS_MICROS), _strict_ts("modifieddate", P.TS_MICROS)),
)

DELIVERY = Entity(
    name="delivery",
    stage_table="stg_delivery",
    stage_columns=("deliveryid", "orderid", "deliveryagentid", "deliverystatus", "estimatedtime", "deliveryaddress",
                   "deliverydate", "createddate", "modifieddate"),
    key=(("delivery_id", "deliveryid", "long"), ("order_id_fk", "orderid", "long"),
         ("delivery_agent_id_fk", "deliveryagentid", "long")),
    columns=(
        ("delivery_status", _c("deliverystatus")),
        ("estimated_time", _c("estimatedtime")),
        ("customer_address_id_fk", _long("deliveryaddress")),
        ("delivery_date", _ts("deliverydate", P.TS_MICROS)),
        ("created_date", _ts("createddate", P.TS_MICROS)),
        ("modified_date", _ts("modifieddate", P.TS_MICROS)),
    ),
    modified="modified_date",
    sk="delivery_sk",
    strict=(_strict_long("deliveryaddress"), _strict_ts("deliverydate", P.TS_MICROS),
            _strict_ts("createddate", P.TS_MICROS), _strict_ts("modifieddate", P.TS_MICROS)),
)

ENTITIES: dict[str, Entity] = {
    e.name: e
    for e in (LOCATION, RESTAURANT, CUSTOMER, ADDRESS, MENU, DELIVERY_AGENT, ORDERS, ORDER_ITEM, DELIVERY)
}

DIMENSIONS = ("location", "restaurant", "customer", "address", "menu", "delivery_agent")
