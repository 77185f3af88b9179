"""Reference SQL for the warehouse queries whose whole result is determined.

Each constant states one query's result in plain SQL over the stage tables (registered
as views under their own names) and is used to test the DataFrame version. Surrogate and
version keys are left open by design, so queries that output them have no entry here;
their tests compare every other column.
"""

from __future__ import annotations

# Whole-number text, a SQL predicate on a text column.
_WHOLE = "(regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL)"


def _whole(c: str) -> str:
    return _WHOLE.format(c=c)


def _long(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


_MICROS = "'%Y-%m-%d %H:%M:%S.%f'"

ENRICH_LOCATION_SQL = """
SELECT CAST(trim(locationid) AS BIGINT) AS location_id, city,
       CASE WHEN state = 'Delhi' THEN 'New Delhi' ELSE state END AS state,
       CASE state WHEN 'Delhi' THEN 'DL' WHEN 'Maharashtra' THEN 'MH' WHEN 'Uttar Pradesh' THEN 'UP'
         WHEN 'Gujarat' THEN 'GJ' WHEN 'Rajasthan' THEN 'RJ' WHEN 'Kerala' THEN 'KL' WHEN 'Punjab' THEN 'PB'
         WHEN 'Karnataka' THEN 'KA' WHEN 'Madhya Pradesh' THEN 'MP' WHEN 'Odisha' THEN 'OR'
         WHEN 'Chandigarh' THEN 'CH' WHEN 'West Bengal' THEN 'WB' WHEN 'Sikkim' THEN 'SK'
         WHEN 'Andhra Pradesh' THEN 'AP' WHEN 'Assam' THEN 'AS' WHEN 'Jammu and Kashmir' THEN 'JK'
         WHEN 'Puducherry' THEN 'PY' WHEN 'Uttarakhand' THEN 'UK' WHEN 'Himachal Pradesh' THEN 'HP'
         WHEN 'Tamil Nadu' THEN 'TN' WHEN 'Goa' THEN 'GA' WHEN 'Telangana' THEN 'TG'
         WHEN 'Chhattisgarh' THEN 'CG' WHEN 'Jharkhand' THEN 'JH' WHEN 'Bihar' THEN 'BR' END AS state_code,
       coalesce(state IN ('Delhi', 'Chandigarh', 'Puducherry', 'Jammu and Kashmir'), false) AS is_union_territory,
       coalesce((state = 'Delhi' AND city = 'New Delhi') OR (state = 'Maharashtra' AND city = 'Mumbai'), false)
         AS capital_city_flag,
       CASE WHEN city IN ('Mumbai', 'Delhi', 'Bengaluru', 'Hyderabad', 'Chennai', 'Kolkata', 'Pune', 'Ahmedabad')
              THEN 'Tier-1'
            WHEN city IN ('Jaipur', 'Lucknow', 'Kanpur', 'Nagpur', 'Indore', 'Bhopal', 'Patna', 'Vadodara',
                          'Coimbatore', 'Ludhiana', 'Agra', 'Nashik', 'Ranchi', 'Meerut', 'Raipur', 'Guwahati',
                          'Chandigarh') THEN 'Tier-2'
            ELSE 'Tier-3' END AS city_tier,
       _stg_file_name
FROM stg_location WHERE """ + _whole("locationid")

# (stage table, first column) of the nine entities.
_KEYS = [("stg_location", "locationid"), ("stg_restaurant", "restaurantid"), ("stg_customer", "customerid"),
         ("stg_address", "addressid"), ("stg_menu", "menuid"), ("stg_delivery_agent", "deliveryagentid"),
         ("stg_orders", "orderid"), ("stg_order_item", "orderitemid"), ("stg_delivery", "deliveryid")]

LOAD_HISTORY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, _stg_file_name AS file_name, max(_stg_file_md5) AS file_md5,
       max(_stg_file_load_ts) AS file_load_ts, count(*) AS rows_loaded,
       count(*) FILTER (WHERE NOT coalesce({_whole(k)}, false)) AS rows_rejected, max(_copy_data_ts) AS last_copy_ts
FROM {t} GROUP BY _stg_file_name""" for t, k in _KEYS)

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count, "
    f"count(*) AS row_count FROM {t}"
    for t in [k[0] for k in _KEYS] + ["dim_customers", "dim_products", "fact_sales"])

_STRICT = {
    "stg_location": "(createddate IS NULL OR try_strptime(createddate, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND "
                    "(modifieddate IS NULL OR try_strptime(modifieddate, '%Y-%m-%d %H:%M:%S') IS NOT NULL)",
    "stg_address": _whole("customerid"),
    "stg_order_item": " AND ".join(
        [_whole("orderid"), _whole("menuid")]
        + [f"({c} IS NULL OR TRY_CAST(trim({c}) AS DECIMAL(38,10)) IS NOT NULL)" for c in ("quantity", "price", "subtotal")]
        + [f"({c} IS NULL OR try_strptime({c}, {_MICROS}) IS NOT NULL)" for c in ("createddate", "modifieddate")]),
    "stg_delivery": " AND ".join(
        [_whole("orderid"), _whole("deliveryagentid"), _whole("deliveryaddress")]
        + [f"({c} IS NULL OR try_strptime({c}, {_MICROS}) IS NOT NULL)"
           for c in ("deliverydate", "createddate", "modifieddate")]),
}

REJECTED_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, _stg_file_name AS file_name, {k} AS raw_key,
       CASE WHEN NOT coalesce({_whole(k)}, false) THEN 'bad key' ELSE 'bad value' END AS reason
FROM {t} WHERE NOT coalesce({_whole(k)}, false) OR NOT coalesce({_STRICT.get(t, 'true')}, false)"""
    for t, k in _KEYS)

_DUP_KEYS = {"stg_order_item": ["orderitemid", "orderid", "menuid"],
             "stg_delivery": ["deliveryid", "orderid", "deliveryagentid"]}

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, key_value, count(*) AS versions FROM (
  SELECT DISTINCT *, concat_ws('|', {', '.join(f'trim({c})' for c in _DUP_KEYS.get(t, [k]))}) AS key_value
  FROM {t} WHERE {_whole(k)}) GROUP BY key_value HAVING count(*) > 1"""
    for t, k in _KEYS)

# The fact's lines, resolved as the warehouse resolves them: clean orders (first row's
# customer, restaurant and date), each (item, order)'s winning line, the order's latest
# delivery, and existence of every referenced key among accepted rows.
_FACT_LINES = f"""
WITH o_acc AS (
  SELECT {_long('orderid')} AS order_id, {_long('customerid')} AS customer_id, {_long('restaurantid')} AS restaurant_id,
         try_strptime(orderdate, {_MICROS}) AS order_date,
         row_number() OVER (PARTITION BY {_long('orderid')} ORDER BY _stg_file_load_ts,
           try_strptime(modifieddate, {_MICROS}) NULLS FIRST, _stg_file_name, orderid NULLS FIRST,
           customerid NULLS FIRST, restaurantid NULLS FIRST, orderdate NULLS FIRST, totalamount NULLS FIRST,
           status NULLS FIRST, paymentmethod NULLS FIRST, createddate NULLS FIRST, modifieddate NULLS FIRST) AS rn
  FROM stg_orders WHERE {_whole('orderid')}),
ord AS (SELECT * FROM o_acc WHERE rn = 1),
i_acc AS (
  SELECT {_long('orderitemid')} AS order_item_id, {_long('orderid')} AS order_id, {_long('menuid')} AS menu_id,
         TRY_CAST(trim(quantity) AS DECIMAL(10,2)) AS quantity, TRY_CAST(trim(price) AS DECIMAL(10,2)) AS price,
         TRY_CAST(trim(subtotal) AS DECIMAL(10,2)) AS subtotal, try_strptime(modifieddate, {_MICROS}) AS modified_dt,
         row_number() OVER (PARTITION BY {_long('orderitemid')}, {_long('orderid')}, {_long('menuid')}
           ORDER BY _stg_file_load_ts DESC, try_strptime(modifieddate, {_MICROS}) DESC NULLS LAST,
           _stg_file_name DESC, orderitemid DESC NULLS LAST, orderid DESC NULLS LAST, menuid DESC NULLS LAST,
           quantity DESC NULLS LAST, price DESC NULLS LAST, subtotal DESC NULLS LAST,
           createddate DESC NULLS LAST, modifieddate DESC NULLS LAST) AS rn
  FROM stg_order_item WHERE {_whole('orderitemid')} AND {_STRICT['stg_order_item']}),
items AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id, order_id ORDER BY modified_dt DESC NULLS LAST,
                                menu_id DESC) AS pick
  FROM i_acc WHERE rn = 1),
d_acc AS (
  SELECT {_long('deliveryid')} AS delivery_id, {_long('orderid')} AS order_id, {_long('deliveryagentid')} AS agent_id,
         deliverystatus AS delivery_status, estimatedtime AS estimated_time, {_long('deliveryaddress')} AS address_id,
         try_strptime(deliverydate, {_MICROS}) AS delivery_date, try_strptime(modifieddate, {_MICROS}) AS modified_date,
         row_number() OVER (PARTITION BY {_long('deliveryid')}, {_long('orderid')}, {_long('deliveryagentid')}
           ORDER BY _stg_file_load_ts DESC, try_strptime(modifieddate, {_MICROS}) DESC NULLS LAST,
           _stg_file_name DESC, deliveryid DESC NULLS LAST, orderid DESC NULLS LAST,
           deliveryagentid DESC NULLS LAST, deliverystatus DESC NULLS LAST, estimatedtime DESC NULLS LAST,
           deliveryaddress DESC NULLS LAST, deliverydate DESC NULLS LAST, createddate DESC NULLS LAST,
           modifieddate DESC NULLS LAST) AS rn
  FROM stg_delivery WHERE {_whole('deliveryid')} AND {_STRICT['stg_delivery']}),
deliv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY delivery_date DESC NULLS LAST,
                   modified_date DESC NULLS LAST, delivery_id DESC, agent_id DESC) AS pick
                 FROM d_acc WHERE rn = 1) WHERE pick = 1),
cust AS (SELECT DISTINCT TRY_CAST(trim(customerid) AS BIGINT) AS id FROM stg_customer WHERE {_whole('customerid')}),
addr AS (SELECT DISTINCT {_long('addressid')} AS id FROM stg_address
         WHERE {_whole('addressid')} AND {_STRICT['stg_address']}),
loc AS (SELECT DISTINCT {_long('locationid')} AS id FROM stg_location
        WHERE {_whole('locationid')} AND {_STRICT['stg_location']}),
rest AS (
  SELECT restaurant_id, location_id, name FROM (
    SELECT {_long('restaurantid')} AS restaurant_id, {_long('locationid')} AS location_id, name,
           row_number() OVER (PARTITION BY {_long('restaurantid')} ORDER BY _stg_file_load_ts DESC,
             try_strptime(modifieddate, {_MICROS}) DESC NULLS LAST, _stg_file_name DESC,
             restaurantid DESC NULLS LAST, name DESC NULLS LAST, cuisinetype DESC NULLS LAST,
             pricing_for_2 DESC NULLS LAST, restaurant_phone DESC NULLS LAST, operatinghours DESC NULLS LAST,
             locationid DESC NULLS LAST, activeflag DESC NULLS LAST, openstatus DESC NULLS LAST,
             locality DESC NULLS LAST, restaurant_address DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST, createddate DESC NULLS LAST, modifieddate DESC NULLS LAST) AS rn
    FROM stg_restaurant WHERE {_whole('restaurantid')}) WHERE rn = 1),
menu AS (SELECT DISTINCT {_long('menuid')} AS id FROM stg_menu WHERE {_whole('menuid')}),
agent AS (SELECT DISTINCT {_long('deliveryagentid')} AS id FROM stg_delivery_agent WHERE {_whole('deliveryagentid')}),
cal AS (SELECT min(CAST(order_date AS DATE)) AS lo FROM ord),
lines AS (
  SELECT i.order_item_id, i.order_id, i.menu_id, i.quantity, i.price, i.subtotal, i.pick,
         d.delivery_status, d.estimated_time, CAST(o.order_date AS DATE) AS order_day, r.name AS restaurant_name,
         CASE WHEN o.order_id IS NULL THEN 'no order'
              WHEN o.order_date IS NULL OR CAST(o.order_date AS DATE) > DATE '2024-12-31' THEN 'no order date'
              WHEN d.order_id IS NULL THEN 'no delivery'
              WHEN c.id IS NULL THEN 'no customer'
              WHEN a.id IS NULL THEN 'no address'
              WHEN r.restaurant_id IS NULL THEN 'no restaurant'
              WHEN l.id IS NULL THEN 'no location'
              WHEN m.id IS NULL THEN 'no menu'
              WHEN g.id IS NULL THEN 'no agent'
              WHEN i.pick > 1 THEN 'superseded' END AS reason
  FROM items i LEFT JOIN ord o ON i.order_id = o.order_id
  LEFT JOIN deliv d ON i.order_id = d.order_id
  LEFT JOIN cust c ON o.customer_id = c.id
  LEFT JOIN addr a ON d.address_id = a.id
  LEFT JOIN rest r ON o.restaurant_id = r.restaurant_id
  LEFT JOIN loc l ON r.location_id = l.id
  LEFT JOIN menu m ON i.menu_id = m.id
  LEFT JOIN agent g ON d.agent_id = g.id),
fact AS (SELECT * FROM lines WHERE reason IS NULL)
"""


def _kpi(keys: list[str], delivered_only: bool) -> str:
    exprs = {"year": "CAST(year(order_day) AS INTEGER) AS year", "month": "CAST(month(order_day) AS INTEGER) AS month",
             "day_of_the_month": "CAST(day(order_day) AS INTEGER) AS day_of_the_month",
             "day_name": "strftime(order_day, '%a') AS day_name", "delivery_status": "delivery_status",
             "restaurant_name": "restaurant_name"}
    sel = ", ".join(exprs[k] for k in keys)
    where = "WHERE delivery_status = 'Delivered'" if delivered_only else ""
    groups = ", ".join(str(i + 1) for i in range(len(keys)))
    return _FACT_LINES + f"""
SELECT {sel}, CAST(sum(subtotal) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT order_id) AS total_orders,
       CAST(round(CAST(sum(subtotal) AS DECIMAL(38,6)) / count(DISTINCT order_id), 2) AS DECIMAL(38,2))
         AS avg_revenue_per_order,
       CAST(round(CAST(sum(subtotal) AS DECIMAL(38,6)) / count(*), 2) AS DECIMAL(38,2)) AS avg_revenue_per_item,
       CAST(max(subtotal) AS DECIMAL(10,2)) AS max_order_value
FROM fact {where} GROUP BY {groups}"""


KPI_YEARLY_SQL = _kpi(["year"], True)
KPI_MONTHLY_SQL = _kpi(["year", "month"], True)
KPI_DAILY_SQL = _kpi(["year", "month", "day_of_the_month"], True)
KPI_WEEKDAY_SQL = _kpi(["year", "month", "day_name"], False)
KPI_RESTAURANT_SQL = _kpi(["year", "month", "delivery_status", "restaurant_name"], False)

PENDING_ORDER_ITEMS_SQL = _FACT_LINES + """
SELECT order_item_id, order_id, menu_id, reason FROM lines WHERE reason IS NOT NULL"""

FACT_LINES_SQL = _FACT_LINES + """
SELECT order_item_id, order_id, CAST(round(quantity, 0) AS BIGINT) AS quantity, price, subtotal,
       delivery_status, estimated_time FROM fact"""

# The clean order-line table without its surrogate key: each (item, order, dish) key's
# latest accepted landed row.
ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id_fk, menu_id_fk, quantity, price, subtotal, created_dt, modified_dt, _stg_file_name
FROM (
  SELECT {_long('orderitemid')} AS order_item_id, {_long('orderid')} AS order_id_fk, {_long('menuid')} AS menu_id_fk,
         TRY_CAST(trim(quantity) AS DECIMAL(10,2)) AS quantity, TRY_CAST(trim(price) AS DECIMAL(10,2)) AS price,
         TRY_CAST(trim(subtotal) AS DECIMAL(10,2)) AS subtotal,
         try_strptime(createddate, {_MICROS}) AS created_dt, try_strptime(modifieddate, {_MICROS}) AS modified_dt,
         _stg_file_name,
         row_number() OVER (PARTITION BY {_long('orderitemid')}, {_long('orderid')}, {_long('menuid')}
           ORDER BY _stg_file_load_ts DESC, try_strptime(modifieddate, {_MICROS}) DESC NULLS LAST,
           _stg_file_name DESC, orderitemid DESC NULLS LAST, orderid DESC NULLS LAST, menuid DESC NULLS LAST,
           quantity DESC NULLS LAST, price DESC NULLS LAST, subtotal DESC NULLS LAST,
           createddate DESC NULLS LAST, modifieddate DESC NULLS LAST) AS rn
  FROM stg_order_item WHERE {_whole('orderitemid')} AND {_STRICT['stg_order_item']})
WHERE rn = 1"""

# The rider dimension without its version key: the clean row of each rider after every
# batch that touched it (name from the rider's first row), a new version where a tracked
# column differs from the previous batch's row, NULL equal to NULL.
_AGENT_RAW = ["deliveryagentid", "name", "phone", "vehicletype", "locationid", "status", "gender", "rating",
              "createddate", "modifieddate"]
DIM_DELIVERY_AGENT_SQL = f"""
WITH acc AS (
  SELECT {_long('deliveryagentid')} AS delivery_agent_id, _stg_file_load_ts AS b, name, phone,
         vehicletype AS vehicle_type, {_long('locationid')} AS location_id_fk, status, gender,
         TRY_CAST(trim(rating) AS DECIMAL(4,2)) AS rating,
         row_number() OVER (PARTITION BY {_long('deliveryagentid')}, _stg_file_load_ts ORDER BY
           try_strptime(modifieddate, {_MICROS}) DESC NULLS LAST, _stg_file_name DESC,
           {', '.join(c + ' DESC NULLS LAST' for c in _AGENT_RAW)}) AS rn_batch,
         row_number() OVER (PARTITION BY {_long('deliveryagentid')} ORDER BY _stg_file_load_ts,
           try_strptime(modifieddate, {_MICROS}) NULLS FIRST, _stg_file_name,
           {', '.join(c + ' NULLS FIRST' for c in _AGENT_RAW)}) AS rn_first
  FROM stg_delivery_agent WHERE {_whole('deliveryagentid')}),
firsts AS (SELECT delivery_agent_id, name FROM acc WHERE rn_first = 1),
snap AS (
  SELECT a.delivery_agent_id, a.b, f.name, a.phone, a.vehicle_type, a.location_id_fk, a.status, a.gender, a.rating
  FROM acc a JOIN firsts f USING (delivery_agent_id) WHERE a.rn_batch = 1),
flagged AS (
  SELECT *, row_number() OVER w = 1
            OR name IS DISTINCT FROM lag(name) OVER w OR phone IS DISTINCT FROM lag(phone) OVER w
            OR vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER w
            OR location_id_fk IS DISTINCT FROM lag(location_id_fk) OVER w
            OR status IS DISTINCT FROM lag(status) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
            OR rating IS DISTINCT FROM lag(rating) OVER w AS opens
  FROM snap WINDOW w AS (PARTITION BY delivery_agent_id ORDER BY b))
SELECT delivery_agent_id, name, phone, vehicle_type, location_id_fk, status, gender, rating,
       b AS eff_start_date, lead(b) OVER (PARTITION BY delivery_agent_id ORDER BY b) AS eff_end_date,
       lead(b) OVER (PARTITION BY delivery_agent_id ORDER BY b) IS NULL AS is_current
FROM flagged WHERE opens"""

# The diner dimension without its version key; the key is the trimmed id text.
_CUSTOMER_RAW = ["customerid", "name", "mobile", "email", "loginbyusing", "gender", "dob", "anniversary",
                 "preferences", "createddate", "modifieddate"]
_ISO_MICROS = "'%Y-%m-%dT%H:%M:%S.%f'"
_CUSTOMER_TRACKED = ["name", "mobile", "email", "login_by_using", "gender", "dob", "anniversary", "preferences"]
DIM_CUSTOMER_SQL = f"""
WITH acc AS (
  SELECT trim(customerid) AS customer_id, _stg_file_load_ts AS b, name, mobile, email,
         loginbyusing AS login_by_using, gender, CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) AS dob,
         CAST(try_strptime(anniversary, '%Y-%m-%d') AS DATE) AS anniversary, preferences,
         row_number() OVER (PARTITION BY trim(customerid), _stg_file_load_ts ORDER BY
           try_strptime(modifieddate, {_ISO_MICROS}) DESC NULLS LAST, _stg_file_name DESC,
           {', '.join(c + ' DESC NULLS LAST' for c in _CUSTOMER_RAW)}) AS rn_batch
  FROM stg_customer WHERE {_whole('customerid')}),
snap AS (SELECT * FROM acc WHERE rn_batch = 1),
flagged AS (
  SELECT *, row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _CUSTOMER_TRACKED)}
    AS opens
  FROM snap WINDOW w AS (PARTITION BY customer_id ORDER BY b))
SELECT customer_id, {', '.join(_CUSTOMER_TRACKED)},
       b AS eff_start_date, lead(b) OVER (PARTITION BY customer_id ORDER BY b) AS eff_end_date,
       lead(b) OVER (PARTITION BY customer_id ORDER BY b) IS NULL AS is_current
FROM flagged WHERE opens"""

def _profile_rows() -> str:
    from tessera.warehouse.entities import ENTITIES, LINEAGE

    parts = []
    for e in ENTITIES.values():
        for c in [*e.stage_columns, *LINEAGE]:
            text = c not in ("_stg_file_load_ts", "_copy_data_ts")
            typ = "string" if text else "timestamp_ntz"
            longest = f"CAST(max(length({c})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"
            parts.append(f"SELECT '{e.stage_table}' AS table_name, '{c}' AS column_name, '{typ}' AS data_type, "
                         f"count(*) AS rows, count(*) - count({c}) AS nulls, {longest} AS max_length "
                         f"FROM {e.stage_table}")
    return "\nUNION ALL\n".join(parts)


# Per stage column: type, rows, NULLs and the longest text in characters.
COLUMN_PROFILE_SQL = _profile_rows()

def _latest(table: str, key_cols: list[str], raw: list[str], modified: str, fmt: str, strict: str = "true",
            first: bool = False) -> str:
    """Window ranking a stage table's accepted rows by the load order (latest or first)."""
    keys = ", ".join(_long(k) for k in key_cols)
    d = "" if first else " DESC"
    nulls = "NULLS FIRST" if first else "NULLS LAST"
    order = ", ".join([f"_stg_file_load_ts{d}", f"try_strptime({modified}, {fmt}){d} {nulls}", f"_stg_file_name{d}"]
                      + [f"{c}{d} {nulls}" for c in raw])
    return f"row_number() OVER (PARTITION BY {keys} ORDER BY {order})"


_SECONDS = "'%Y-%m-%d %H:%M:%S'"
_ISO_SECONDS = "'%Y-%m-%dT%H:%M:%S'"

# Child rows of the clean tables whose non-NULL foreign key has no parent.
ORPHAN_REPORT_SQL = f"""
WITH loc AS (SELECT DISTINCT {_long('locationid')} AS id FROM stg_location
             WHERE {_whole('locationid')} AND {_STRICT['stg_location']}),
cust AS (SELECT DISTINCT TRY_CAST(trim(customerid) AS BIGINT) AS id FROM stg_customer WHERE {_whole('customerid')}),
rest_all AS (SELECT {_long('restaurantid')} AS id, {_long('locationid')} AS fk,
             {_latest('stg_restaurant', ['restaurantid'], ['restaurantid', 'name', 'cuisinetype', 'pricing_for_2',
                      'restaurant_phone', 'operatinghours', 'locationid', 'activeflag', 'openstatus', 'locality',
                      'restaurant_address', 'latitude', 'longitude', 'createddate', 'modifieddate'],
                      'modifieddate', _MICROS)} AS rn
             FROM stg_restaurant WHERE {_whole('restaurantid')}),
agent_all AS (SELECT {_long('deliveryagentid')} AS id, {_long('locationid')} AS fk,
              {_latest('stg_delivery_agent', ['deliveryagentid'], _AGENT_RAW, 'modifieddate', _MICROS)} AS rn
              FROM stg_delivery_agent WHERE {_whole('deliveryagentid')}),
addr_all AS (SELECT {_long('addressid')} AS id, {_long('customerid')} AS fk,
             {_latest('stg_address', ['addressid'], ['addressid', 'customerid', 'flatno', 'houseno', 'floor',
                      'building', 'landmark', 'locality', 'city', 'state', 'pincode', 'coordinates', 'primaryflag',
                      'addresstype', 'createddate', 'modifieddate'], 'modifieddate', _ISO_SECONDS, first=True)} AS rn
             FROM stg_address WHERE {_whole('addressid')} AND {_STRICT['stg_address']}),
menu_all AS (SELECT {_long('menuid')} AS id, {_long('restaurantid')} AS fk,
             {_latest('stg_menu', ['menuid'], ['menuid', 'restaurantid', 'itemname', 'description', 'price',
                      'category', 'availability', 'itemtype', 'createddate', 'modifieddate'],
                      'modifieddate', _MICROS)} AS rn
             FROM stg_menu WHERE {_whole('menuid')}),
ord_all AS (SELECT {_long('orderid')} AS id, {_long('customerid')} AS cust_fk, {_long('restaurantid')} AS rest_fk,
            {_latest('stg_orders', ['orderid'], ['orderid', 'customerid', 'restaurantid', 'orderdate', 'totalamount',
                     'status', 'paymentmethod', 'createddate', 'modifieddate'], 'modifieddate', _MICROS,
                     first=True)} AS rn
            FROM stg_orders WHERE {_whole('orderid')}),
item AS (SELECT DISTINCT {_long('orderitemid')} AS item_id, {_long('orderid')} AS order_id, {_long('menuid')} AS menu_id
         FROM stg_order_item WHERE {_whole('orderitemid')} AND {_STRICT['stg_order_item']}),
deliv_all AS (SELECT {_long('deliveryid')} AS delivery_id, {_long('orderid')} AS order_id,
              {_long('deliveryagentid')} AS agent_id, {_long('deliveryaddress')} AS address_id,
              {_latest('stg_delivery', ['deliveryid', 'orderid', 'deliveryagentid'], ['deliveryid', 'orderid',
                       'deliveryagentid', 'deliverystatus', 'estimatedtime', 'deliveryaddress', 'deliverydate',
                       'createddate', 'modifieddate'], 'modifieddate', _MICROS)} AS rn
              FROM stg_delivery WHERE {_whole('deliveryid')} AND {_STRICT['stg_delivery']}),
rest AS (SELECT id, fk FROM rest_all WHERE rn = 1), agent AS (SELECT id, fk FROM agent_all WHERE rn = 1),
addr AS (SELECT id, fk FROM addr_all WHERE rn = 1), menu AS (SELECT id, fk FROM menu_all WHERE rn = 1),
ord AS (SELECT id, cust_fk, rest_fk FROM ord_all WHERE rn = 1), deliv AS (SELECT * FROM deliv_all WHERE rn = 1)
SELECT 'restaurant.location_id_fk' AS relationship, CAST(id AS VARCHAR) AS child_key, fk AS missing_key
  FROM rest WHERE fk IS NOT NULL AND fk NOT IN (SELECT id FROM loc)
UNION ALL SELECT 'delivery_agent.location_id_fk', CAST(id AS VARCHAR), fk FROM agent
  WHERE fk IS NOT NULL AND fk NOT IN (SELECT id FROM loc)
UNION ALL SELECT 'address.customer_id_fk', CAST(id AS VARCHAR), fk FROM addr
  WHERE fk IS NOT NULL AND fk NOT IN (SELECT id FROM cust WHERE id IS NOT NULL)
UNION ALL SELECT 'orders.customer_id_fk', CAST(id AS VARCHAR), cust_fk FROM ord
  WHERE cust_fk IS NOT NULL AND cust_fk NOT IN (SELECT id FROM cust WHERE id IS NOT NULL)
UNION ALL SELECT 'menu.restaurant_id_fk', CAST(id AS VARCHAR), fk FROM menu
  WHERE fk IS NOT NULL AND fk NOT IN (SELECT id FROM rest)
UNION ALL SELECT 'orders.restaurant_id_fk', CAST(id AS VARCHAR), rest_fk FROM ord
  WHERE rest_fk IS NOT NULL AND rest_fk NOT IN (SELECT id FROM rest)
UNION ALL SELECT 'order_item.order_id_fk', concat_ws('|', item_id, order_id, menu_id), order_id FROM item
  WHERE order_id NOT IN (SELECT id FROM ord)
UNION ALL SELECT 'delivery.order_id_fk', concat_ws('|', delivery_id, order_id, agent_id), order_id FROM deliv
  WHERE order_id NOT IN (SELECT id FROM ord)
UNION ALL SELECT 'order_item.menu_id_fk', concat_ws('|', item_id, order_id, menu_id), menu_id FROM item
  WHERE menu_id NOT IN (SELECT id FROM menu)
UNION ALL SELECT 'delivery.delivery_agent_id_fk', concat_ws('|', delivery_id, order_id, agent_id), agent_id FROM deliv
  WHERE agent_id NOT IN (SELECT id FROM agent)
UNION ALL SELECT 'delivery.customer_address_id_fk', concat_ws('|', delivery_id, order_id, agent_id), address_id
  FROM deliv WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM addr)"""

# One calendar row per day from the earliest clean order date (each order's first row)
# to 2024-12-31.
DIM_DATE_SQL = f"""
WITH o AS (
  SELECT try_strptime(orderdate, {_MICROS}) AS order_date,
         {_latest('stg_orders', ['orderid'], ['orderid', 'customerid', 'restaurantid', 'orderdate', 'totalamount',
                  'status', 'paymentmethod', 'createddate', 'modifieddate'], 'modifieddate', _MICROS, first=True)} AS rn
  FROM stg_orders WHERE {_whole('orderid')}),
span AS (SELECT min(CAST(order_date AS DATE)) AS lo FROM o WHERE rn = 1),
days AS (SELECT CAST(unnest(generate_series(lo, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d
         FROM span WHERE lo <= DATE '2024-12-31')
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_dim_hk, d AS calendar_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(weekofyear(d) AS INTEGER) AS week, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_the_month,
       strftime(d, '%a') AS day_name
FROM days"""

_CHANGE_COLS = ["name", "mobile", "email", "login_by_using", "gender", "dob", "anniversary", "preferences",
                "created_dt", "modified_dt"]
_CUSTOMER_ROWS = f"""
acc AS (
  SELECT trim(customerid) AS customer_id, _stg_file_load_ts AS b, name, mobile, email, loginbyusing AS login_by_using,
         gender, CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) AS dob,
         CAST(try_strptime(anniversary, '%Y-%m-%d') AS DATE) AS anniversary, preferences,
         try_strptime(createddate, {_ISO_MICROS}) AS created_dt, try_strptime(modifieddate, {_ISO_MICROS}) AS modified_dt,
         _stg_file_name, {', '.join(f'{c} AS raw_{c}' for c in _CUSTOMER_RAW)}
  FROM stg_customer WHERE {_whole('customerid')}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY b DESC, modified_dt DESC NULLS LAST,
              _stg_file_name DESC, {', '.join(f'raw_{c} DESC NULLS LAST' for c in _CUSTOMER_RAW)}) AS rn_after,
         row_number() OVER (PARTITION BY customer_id, b < TIMESTAMP '2024-07-01' ORDER BY b DESC,
              modified_dt DESC NULLS LAST, _stg_file_name DESC,
              {', '.join(f'raw_{c} DESC NULLS LAST' for c in _CUSTOMER_RAW)}) AS rn_part
  FROM acc)"""

# Net changes of the clean diner table between files landed before 2024-07-01 and all files.
CUSTOMER_CHANGES_SQL = f"""
WITH {_CUSTOMER_ROWS},
aft AS (SELECT * FROM ranked WHERE rn_after = 1),
bef AS (SELECT * FROM ranked WHERE rn_part = 1 AND b < TIMESTAMP '2024-07-01'),
j AS (
  SELECT a.customer_id, bef.customer_id IS NOT NULL AS existed,
         bef.customer_id IS NOT NULL AND ({' OR '.join(f'a.{c} IS DISTINCT FROM bef.{c}' for c in _CHANGE_COLS)}) AS changed,
         {', '.join(f'a.{c} AS a_{c}' for c in _CHANGE_COLS)}, {', '.join(f'bef.{c} AS b_{c}' for c in _CHANGE_COLS)}
  FROM aft a LEFT JOIN bef USING (customer_id))
SELECT 'INSERT' AS _action, changed AS _is_update, customer_id, {', '.join(f'a_{c} AS {c}' for c in _CHANGE_COLS)}
FROM j WHERE NOT existed OR changed
UNION ALL
SELECT 'DELETE', true, customer_id, {', '.join(f'b_{c}' for c in _CHANGE_COLS)} FROM j WHERE changed"""

CHANGE_COUNTS_SQL = f"""
SELECT _action, _is_update, count(*) AS changes FROM ({CUSTOMER_CHANGES_SQL}) GROUP BY 1, 2"""

_ORDER_RAW = ["orderid", "customerid", "restaurantid", "orderdate", "totalamount", "status", "paymentmethod",
              "createddate", "modifieddate"]

# The clean orders: customer, restaurant, order date and creation time from each order's
# first row; amount, status, payment method, modified time and file from its latest row.
LOAD_ORDERS_SQL = f"""
WITH acc AS (
  SELECT {_long('orderid')} AS order_id, {_long('customerid')} AS customer_id_fk,
         {_long('restaurantid')} AS restaurant_id_fk, try_strptime(orderdate, {_MICROS}) AS order_date,
         TRY_CAST(trim(totalamount) AS DECIMAL(10,2)) AS total_amount, status, paymentmethod AS payment_method,
         try_strptime(createddate, {_MICROS}) AS created_dt, try_strptime(modifieddate, {_MICROS}) AS modified_dt,
         _stg_file_name,
         {_latest('stg_orders', ['orderid'], _ORDER_RAW, 'modifieddate', _MICROS)} AS rn_last,
         {_latest('stg_orders', ['orderid'], _ORDER_RAW, 'modifieddate', _MICROS, first=True)} AS rn_first
  FROM stg_orders WHERE {_whole('orderid')})
SELECT l.order_id AS order_sk, l.order_id, f.customer_id_fk, f.restaurant_id_fk, f.order_date, l.total_amount,
       l.status, l.payment_method, f.created_dt, l.modified_dt, l._stg_file_name
FROM acc l JOIN acc f ON l.order_id = f.order_id AND l.rn_last = 1 AND f.rn_first = 1"""

_MENU_RAW = ["menuid", "restaurantid", "itemname", "description", "price", "category", "availability", "itemtype",
             "createddate", "modifieddate"]

# The clean menu: every column from each dish's latest row.
LOAD_MENU_SQL = f"""
SELECT menu_id AS menu_sk, menu_id, restaurant_id_fk, item_name, description, price, category, availability,
       item_type, created_dt, modified_dt, _stg_file_name
FROM (
  SELECT {_long('menuid')} AS menu_id, {_long('restaurantid')} AS restaurant_id_fk, trim(itemname) AS item_name,
         trim(description) AS description, TRY_CAST(trim(price) AS DECIMAL(10,2)) AS price, trim(category) AS category,
         CASE lower(availability) WHEN 'true' THEN true WHEN 'false' THEN false END AS availability,
         trim(itemtype) AS item_type, try_strptime(createddate, {_MICROS}) AS created_dt,
         try_strptime(modifieddate, {_MICROS}) AS modified_dt, _stg_file_name,
         {_latest('stg_menu', ['menuid'], _MENU_RAW, 'modifieddate', _MICROS)} AS rn
  FROM stg_menu WHERE {_whole('menuid')})
WHERE rn = 1"""

_ADDRESS_RAW = ["addressid", "customerid", "flatno", "houseno", "floor", "building", "landmark", "locality", "city",
                "state", "pincode", "coordinates", "primaryflag", "addresstype", "createddate", "modifieddate"]
_ADDRESS_TEXT = ["flatno AS flat_no", "houseno AS house_no", "floor", "building", "landmark", "locality", "city",
                 "state", "pincode", "coordinates", "primaryflag AS primary_flag", "addresstype AS address_type"]

# The clean addresses: the owning diner from each address's first row, the rest latest.
LOAD_ADDRESS_SQL = f"""
WITH acc AS (
  SELECT {_long('addressid')} AS address_id, {_long('customerid')} AS customer_id_fk, {', '.join(_ADDRESS_TEXT)},
         try_strptime(createddate, {_ISO_SECONDS}) AS created_date,
         try_strptime(modifieddate, {_ISO_SECONDS}) AS modified_date, _stg_file_name,
         {_latest('stg_address', ['addressid'], _ADDRESS_RAW, 'modifieddate', _ISO_SECONDS)} AS rn_last,
         {_latest('stg_address', ['addressid'], _ADDRESS_RAW, 'modifieddate', _ISO_SECONDS, first=True)} AS rn_first
  FROM stg_address WHERE {_whole('addressid')} AND {_STRICT['stg_address']})
SELECT l.address_id AS address_sk, l.address_id, f.customer_id_fk, l.flat_no, l.house_no, l.floor, l.building,
       l.landmark, l.locality, l.city, l.state, l.pincode, l.coordinates, l.primary_flag, l.address_type,
       l.created_date, l.modified_date, l._stg_file_name
FROM acc l JOIN acc f ON l.address_id = f.address_id AND l.rn_last = 1 AND f.rn_first = 1"""

# The clean riders: the name from each rider's first row, the rest latest.
LOAD_DELIVERY_AGENT_SQL = f"""
WITH acc AS (
  SELECT {_long('deliveryagentid')} AS delivery_agent_id, name, phone, vehicletype AS vehicle_type,
         {_long('locationid')} AS location_id_fk, status, gender, TRY_CAST(trim(rating) AS DECIMAL(4,2)) AS rating,
         try_strptime(createddate, {_MICROS}) AS created_dt, try_strptime(modifieddate, {_MICROS}) AS modified_dt,
         _stg_file_name,
         {_latest('stg_delivery_agent', ['deliveryagentid'], _AGENT_RAW, 'modifieddate', _MICROS)} AS rn_last,
         {_latest('stg_delivery_agent', ['deliveryagentid'], _AGENT_RAW, 'modifieddate', _MICROS, first=True)} AS rn_first
  FROM stg_delivery_agent WHERE {_whole('deliveryagentid')})
SELECT l.delivery_agent_id AS delivery_agent_sk, l.delivery_agent_id, f.name, l.phone, l.vehicle_type,
       l.location_id_fk, l.status, l.gender, l.rating, l.created_dt, l.modified_dt, l._stg_file_name
FROM acc l JOIN acc f ON l.delivery_agent_id = f.delivery_agent_id AND l.rn_last = 1 AND f.rn_first = 1"""

_RESTAURANT_RAW = ["restaurantid", "name", "cuisinetype", "pricing_for_2", "restaurant_phone", "operatinghours",
                   "locationid", "activeflag", "openstatus", "locality", "restaurant_address", "latitude",
                   "longitude", "createddate", "modifieddate"]

# The clean restaurants: every column from each restaurant's latest row.
LOAD_RESTAURANT_SQL = f"""
SELECT restaurant_id AS restaurant_sk, * EXCLUDE (rn) FROM (
  SELECT {_long('restaurantid')} AS restaurant_id, name, cuisinetype AS cuisine_type,
         TRY_CAST(trim(pricing_for_2) AS DECIMAL(10,2)) AS pricing_for_two, restaurant_phone,
         operatinghours AS operating_hours, {_long('locationid')} AS location_id_fk, activeflag AS active_flag,
         openstatus AS open_status, locality, restaurant_address,
         TRY_CAST(trim(latitude) AS DECIMAL(9,6)) AS latitude, TRY_CAST(trim(longitude) AS DECIMAL(9,6)) AS longitude,
         try_strptime(createddate, {_MICROS}) AS created_dt, try_strptime(modifieddate, {_MICROS}) AS modified_dt,
         _stg_file_name,
         {_latest('stg_restaurant', ['restaurantid'], _RESTAURANT_RAW, 'modifieddate', _MICROS)} AS rn
  FROM stg_restaurant WHERE {_whole('restaurantid')})
WHERE rn = 1"""

# The rider dimension with its version key: rider id * 2^20 + the version's ordinal.
DIM_DELIVERY_AGENT_KEYED_SQL = f"""
SELECT delivery_agent_id * 1048576 + row_number() OVER (PARTITION BY delivery_agent_id ORDER BY eff_start_date)
         AS delivery_agent_hk, *
FROM ({DIM_DELIVERY_AGENT_SQL})"""

_MENU_TRACKED = ["restaurant_id_fk", "item_name", "description", "price", "category", "availability", "item_type"]

# The menu dimension with its version keys: dish id * 2^20 + the version's ordinal.
DIM_MENU_SQL = f"""
WITH acc AS (
  SELECT {_long('menuid')} AS menu_id, _stg_file_load_ts AS b, {_long('restaurantid')} AS restaurant_id_fk,
         trim(itemname) AS item_name, trim(description) AS description,
         TRY_CAST(trim(price) AS DECIMAL(10,2)) AS price, trim(category) AS category,
         CASE lower(availability) WHEN 'true' THEN true WHEN 'false' THEN false END AS availability,
         trim(itemtype) AS item_type,
         row_number() OVER (PARTITION BY {_long('menuid')}, _stg_file_load_ts ORDER BY
           try_strptime(modifieddate, {_MICROS}) DESC NULLS LAST, _stg_file_name DESC,
           {', '.join(c + ' DESC NULLS LAST' for c in _MENU_RAW)}) AS rn_batch
  FROM stg_menu WHERE {_whole('menuid')}),
snap AS (SELECT * FROM acc WHERE rn_batch = 1),
flagged AS (
  SELECT *, row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _MENU_TRACKED)}
    AS opens
  FROM snap WINDOW w AS (PARTITION BY menu_id ORDER BY b)),
versions AS (SELECT * FROM flagged WHERE opens)
SELECT menu_id * 1048576 + row_number() OVER v AS menu_dim_key, menu_id, {', '.join(_MENU_TRACKED)},
       b AS eff_start_date, lead(b) OVER v AS eff_end_date, lead(b) OVER v IS NULL AS is_current
FROM versions WINDOW v AS (PARTITION BY menu_id ORDER BY b)"""

WAREHOUSE_SQL = {
    "wh_enrich_location": ENRICH_LOCATION_SQL,
    "wh_load_history": LOAD_HISTORY_SQL,
    "wh_table_profile": TABLE_PROFILE_SQL,
    "wh_rejected_rows": REJECTED_ROWS_SQL,
    "wh_duplicate_keys": DUPLICATE_KEYS_SQL,
    "wh_kpi_yearly": KPI_YEARLY_SQL,
    "wh_kpi_monthly": KPI_MONTHLY_SQL,
    "wh_kpi_daily": KPI_DAILY_SQL,
    "wh_kpi_weekday": KPI_WEEKDAY_SQL,
    "wh_kpi_restaurant": KPI_RESTAURANT_SQL,
    "wh_pending_order_items": PENDING_ORDER_ITEMS_SQL,
    "wh_column_profile": COLUMN_PROFILE_SQL,
    "wh_orphan_report": ORPHAN_REPORT_SQL,
    "wh_dim_date": DIM_DATE_SQL,
    "wh_customer_changes": CUSTOMER_CHANGES_SQL,
    "wh_change_counts": CHANGE_COUNTS_SQL,
    "wh_load_orders": LOAD_ORDERS_SQL,
    "wh_load_menu": LOAD_MENU_SQL,
    "wh_load_address": LOAD_ADDRESS_SQL,
    "wh_load_delivery_agent": LOAD_DELIVERY_AGENT_SQL,
    "wh_load_restaurant": LOAD_RESTAURANT_SQL,
    "wh_dim_delivery_agent": DIM_DELIVERY_AGENT_KEYED_SQL,
    "wh_dim_menu": DIM_MENU_SQL,
}
