"""Brute-force Python reference implementations of the queries over records and raw lines."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

from tests import rules
from tests.support import read_table_rows

HOUR = timedelta(hours=1)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def records(data_dir, once=False):
    rows = read_table_rows(data_dir, "stream_records")
    return list({row["record_id"]: row for row in rows}.values()) if once else rows


def parse_record_events(data_dir, once=False):
    parsed = (
        (row, rules.parse_record_event(row["data"])) for row in records(data_dir, once)
    )
    return [(row, event) for row, event in parsed if event is not None]


def parse_line_events(data_dir, table="raw_lines"):
    parsed = (
        (row, rules.event(row["body"])) for row in read_table_rows(data_dir, table)
    )
    return [(row, event) for row, event in parsed if event is not None]


def curated(data_dir):
    rows = read_table_rows(data_dir, "curated_sales")
    return [{**row, "region": row["region"] or None} for row in rows]


def text(event, key):
    return rules.text(event.get(key))


def extract_sale(event):
    return text(event, "id"), rules.region(event), rules.amount(event)


def decode_payloads(data_dir):
    for row in records(data_dir):
        payload = rules.payload(row["data"])
        yield row["record_id"], {None: "undecodable", "": "blank"}.get(
            payload, "text"
        ), payload


def dead_letter_reasons(data_dir):
    for row in records(data_dir):
        data = row["data"]
        if rules.result(data) == "ProcessingFailed":
            reasons = {
                "no_data": data is None,
                "bad_base64": rules.payload_bytes(data) is None,
                "bad_utf8": rules.payload(data) is None,
                "bad_json": rules.parse_json(rules.payload(data)) is rules.INVALID,
                "not_object": True,
            }
            yield row["record_id"], row["producer"], data, next(
                filter(reasons.get, reasons)
            )


def flatten_payload_fields(data_dir):
    for row, event in parse_record_events(data_dir):
        for key, value in event.items():
            json_type = rules.kind(value)
            yield (
                row["record_id"],
                key,
                json_type,
                rules.text(value) if json_type in ("string", "boolean") else None,
                value if json_type == "integer" else None,
                float(value) if json_type == "number" else None,
                len(value) if json_type in ("array", "object") else None,
            )


def collapse_retried_batches(data_dir):
    deliveries_by_id = group_by_key(
        (
            record["record_id"],
            (batch["invoked_ts"], batch["batch_id"], position, record["data"]),
        )
        for batch in read_table_rows(data_dir, "record_batches")
        for position, record in enumerate(batch["records"] or [])
        if record and record["record_id"] is not None
    )
    for record_id, deliveries in deliveries_by_id.items():
        attempts = len({batch_id for _, batch_id, _, _ in deliveries})
        latest = max(deliveries)
        yield record_id, attempts, attempts >= 4, min(deliveries)[0], latest[
            1
        ], rules.result(latest[3])


def ingest_counts(data_dir):
    group_keys = (
        (row["producer"], rules.hour_folder(row["arrival_ts"]))
        for row in records(data_dir)
    )
    for key, rows in group_by_key(
        zip(group_keys, records(data_dir), strict=True)
    ).items():
        results = Counter(rules.result(row["data"]) for row in rows)
        duplicate_count = len(rows) - len({row["record_id"] for row in rows})
        result_counts = results["Ok"], results["Dropped"], results["ProcessingFailed"]
        yield *key, len(rows), *result_counts, duplicate_count


def payload_key_spellings(data_dir):
    overwritten = defaultdict(list)
    for row, _ in parse_record_events(data_dir):
        keys = [key for key, _ in rules.parse_json(rules.payload(row["data"])).pairs]
        last_spelling = {key.lower(): key for key in keys}
        for key in set(keys):
            overwritten[row["producer"], key].append(last_spelling[key.lower()] != key)
    return [
        (*key, key[1].lower(), len(flags), sum(flags))
        for key, flags in overwritten.items()
    ]


def replay_dead_letters(data_dir):
    for row in records(data_dir, once=True):
        payload = rules.payload(row["data"], forgiving=True)
        if rules.result(row["data"]) != "ProcessingFailed" or payload is None:
            continue
        values = rules.parse_json(payload)
        if isinstance(values, dict):
            values = [values]
        elif not isinstance(values, list):
            values = [rules.parse_json(line.strip()) for line in payload.split("\n")]
        events = [
            rules.lowercase_keys(value, True)
            for value in values
            if isinstance(value, dict)
        ]
        for event_no, event in enumerate(events, start=1):
            fields = text(event, "id"), text(event, "region"), rules.amount(event)
            yield row["record_id"], event_no, *fields


def scan_raw_declared_schema(data_dir):
    for row in read_table_rows(data_dir, "raw_lines"):
        event = rules.event(row["body"])
        partition = rules.hour_folder(row["arrival_ts"])
        if event is not None:
            gift = event["gift"] if isinstance(event.get("gift"), bool) else None
            quantity = rules.integer(event.get("quantity"))
            event_time = rules.parse_timestamp(event.get("event_time"))
            yield partition, text(event, "id"), text(
                event, "region"
            ), quantity, gift, event_time, None
        elif row["body"].strip(" \t"):
            yield partition, None, None, None, None, None, row["body"]


def detect_amount_key(events):
    return "sales" if any("sales" in event for _, event in events) else "amount"


def curate_raw_zone(data_dir):
    events = parse_line_events(data_dir)
    amount_key = detect_amount_key(events)
    for _, event in events:
        yield *extract_sale(event)[:2], text(
            event, "category"
        ), rules.parse_money_or_zero(event.get(amount_key))


def curate_upload_feeds(data_dir):
    events_by_feed = group_by_key(
        (row["feed"], (row, event))
        for row, event in parse_line_events(data_dir, "upload_lines")
    )
    for feed in {row["feed"] for row in read_table_rows(data_dir, "upload_lines")}:
        events, amount_key = events_by_feed[feed], detect_amount_key(
            events_by_feed[feed]
        )
        if any("region" in event for _, event in events):
            for _, event in events:
                yield feed, "curated", *extract_sale(event)[
                    :2
                ], rules.parse_money_or_zero(event.get(amount_key))
        else:
            yield feed, "no_region" if events else "empty", None, None, None


def curate_till_exports(data_dir):
    for row in read_table_rows(data_dir, "till_exports"):
        normalized = {
            "region": row["region"] or None,
            "amount": rules.parse_money_or_zero(row["amount"]),
        }
        yield (row | normalized).values()


def append_with_schema_drift(data_dir):
    for row in curated(data_dir):
        yield *map(
            row.get,
            ("id", "region", "sales", "quantity", "event_time", "coupon", "load_date"),
        ),
    for row, event in parse_line_events(data_dir):
        quantity = rules.integer(event.get("quantity"))
        event_time = rules.parse_timestamp(event.get("event_time"))
        load_date = row["landed_ts"].date() + timedelta(days=1)
        yield *extract_sale(event), quantity, event_time, text(
            event, "coupon"
        ), load_date


def backfill_raw_day(data_dir):
    events = parse_line_events(data_dir)
    amounts = defaultdict(list)
    amount_key = detect_amount_key(events)
    for row, event in events:
        day = row["arrival_ts"].date()
        amount = (
            rules.amount(event)
            if day == date(2025, 12, 27)
            else rules.parse_money_or_zero(event.get(amount_key))
        )
        amounts[day, rules.region(event)].append(amount)
    return [(*group, len(values), sum(values)) for group, values in amounts.items()]


def upsert_curated_by_id(data_dir):
    versions_by_id = group_by_key(
        (
            text(event, "id"),
            (row["arrival_ts"], row["object_key"], row["line_no"], extract_sale(event)),
        )
        for row, event in parse_line_events(data_dir)
        if event.get("id") is not None
    )
    existing_rows = curated(data_dir)
    existing_ids = {row["id"] for row in existing_rows}
    for row in existing_rows:
        if row["id"] not in versions_by_id:
            yield row["id"], row["region"], row["sales"], "kept"
    for sale_id, versions in versions_by_id.items():
        yield *max(versions)[-1], "updated" if sale_id in existing_ids else "inserted"


def crawl_raw_zone(data_dir):
    types_by_key = group_by_key(
        (key, rules.kind(value))
        for _, event in parse_line_events(data_dir)
        for key, value in event.items()
    )
    catalog_types = {
        ("boolean",): "boolean",
        ("integer",): "bigint",
        ("number",): "double",
        ("integer", "number"): "double",
        ("object",): "struct",
        ("array",): "array",
    }
    for key, json_types in types_by_key.items():
        non_null = [json_type for json_type in json_types if json_type != "null"]
        yield key, catalog_types.get(tuple(sorted(set(non_null))), "string"), len(
            json_types
        ), len(non_null)


def get_registered_raw_types(data_dir):
    return {
        row["column_name"]: row["data_type"]
        for row in read_table_rows(data_dir, "catalog_columns")
        if (row["db_name"], row["table_name"]) == ("raw_db", "raw_sales")
    }


def merge_catalog_columns(data_dir):
    unmatched_columns = get_registered_raw_types(data_dir)
    for name, inferred_type, _, non_null_count in crawl_raw_zone(data_dir):
        old_type = unmatched_columns.pop(name, None)
        if old_type is None:
            yield name, None, inferred_type, "added"
            continue
        widened_type = (
            "double" if {old_type, inferred_type} == {"bigint", "double"} else "string"
        )
        new_type = (
            widened_type if non_null_count and inferred_type != old_type else old_type
        )
        yield name, old_type, new_type, (
            "unchanged" if new_type == old_type else "widened"
        )
    yield from (
        (name, old_type, old_type, "unseen")
        for name, old_type in unmatched_columns.items()
    )


def analyst_sql(data_dir):
    raw_counts = Counter(
        rules.region(event) for _, event in parse_line_events(data_dir)
    )
    curated_sales = group_by_key(
        (row["region"], row["sales"]) for row in curated(data_dir)
    )
    return [
        (
            region,
            raw_counts[region],
            len(curated_sales[region]),
            sum(curated_sales[region]),
        )
        for region in {*raw_counts, *curated_sales}
    ]


def raw_schema_drift_by_day(data_dir):
    events_by_day = group_by_key(
        (row["arrival_ts"].date(), event) for row, event in parse_line_events(data_dir)
    )

    def get_observed_types(day, key):
        json_types = {
            rules.kind(event[key], integers_apart=False)
            for event in events_by_day[day]
            if key in event
        }
        return ",".join(sorted(json_types)) or None

    for previous_day, day in pairwise(sorted(events_by_day)):
        for key in {
            key
            for event in events_by_day[previous_day] + events_by_day[day]
            for key in event
        }:
            old_types = get_observed_types(previous_day, key)
            new_types = get_observed_types(day, key)
            if old_types != new_types:
                change = (
                    "retyped"
                    if old_types and new_types
                    else "appeared" if new_types else "vanished"
                )
                yield day, key, change, old_types, new_types


def nested_field_paths(data_dir):
    def walk(value, path, depth):
        if isinstance(value, dict):
            children = [
                (k.replace("~", "~0").replace("/", "~1"), v) for k, v in value.items()
            ]
        else:
            children = (
                [("*", item) for item in value] if isinstance(value, list) else []
            )
        for segment, child in children:
            yield f"{path}/{segment}", rules.kind(child, integers_apart=False), depth
            yield from walk(child, f"{path}/{segment}", depth + 1)

    value_counts, line_counts = Counter(), Counter()
    for _, event in parse_line_events(data_dir):
        value_counts.update(walk(event, "", 1))
        line_counts.update(set(walk(event, "", 1)))
    return [(*key, count, line_counts[key]) for key, count in value_counts.items()]


def zeroed_sales_audit(data_dir):
    amounts = defaultdict(list)
    for _, event in parse_line_events(data_dir):
        sales = event.get("sales")
        amount = event.get("amount")
        causes = {
            "missing": sales is None and amount is None,
            "amount_only": sales is None,
            "not_numeric": not rules.is_numeric(sales),
            "overflow": rules.parse_money(sales) is None,
            "zero": True,
        }
        if not rules.parse_money_or_zero(sales):
            cause = next(filter(causes.get, causes))
            amounts[rules.region(event), cause].append(
                rules.parse_money_or_zero(amount)
            )
    return [(*group, len(values), sum(values)) for group, values in amounts.items()]


def reconcile_raw_with_curated(data_dir):
    curated_by_id = group_by_key(
        (row["id"], (row["region"], row["sales"])) for row in curated(data_dir)
    )
    raw_by_id = group_by_key(
        (extract_sale(event)[0], extract_sale(event)[1:])
        for _, event in parse_line_events(data_dir)
    )
    raw_by_id.pop(None, None)
    for sale_id, raw_rows in raw_by_id.items():
        curated_rows = curated_by_id[sale_id]
        status = (
            "new"
            if not curated_rows
            else "resent" if set(raw_rows) <= set(curated_rows) else "conflict"
        )
        raw_sales, curated_sales = (
            sum(amount for _, amount in rows) for rows in (raw_rows, curated_rows)
        )
        yield sale_id, status, len(raw_rows), raw_sales, len(
            curated_rows
        ), curated_sales


def raw_tender_totals(data_dir):
    payments = group_by_key(
        (
            (rules.region(event), text(tender, "Method")),
            rules.parse_money_or_zero(tender.get("Paid")),
        )
        for _, event in parse_line_events(data_dir)
        if isinstance(event.get("tenders"), list)
        for tender in event["tenders"]
        if isinstance(tender, dict)
    )
    return [(*group, len(values), sum(values)) for group, values in payments.items()]


def stream_region_totals(data_dir):
    sales_by_region = group_by_key(
        (rules.region(event), (rules.amount(event), row["arrival_ts"]))
        for row, event in parse_record_events(data_dir)
    )
    for region, sales in sales_by_region.items():
        amounts, arrival_times = zip(*sales, strict=True)
        yield region, len(sales), sum(amounts), max(arrival_times)


def records_to_summary(data_dir):
    return [(region, amount) for region, _, amount, _ in stream_region_totals(data_dir)]


def stream_hourly_sales(data_dir):
    hourly_sales = defaultdict(list)
    for row, event in parse_record_events(data_dir, once=True):
        if event_time := rules.parse_timestamp(event.get("event_time")):
            key = event_time.replace(minute=0, second=0), rules.region(event)
            hourly_sales[key].append(
                (rules.amount(event), row["arrival_ts"] - event_time > HOUR)
            )
    return [
        (*key, len(sales), *map(sum, zip(*sales, strict=True)))
        for key, sales in hourly_sales.items()
    ]


def stream_latest_sales(data_dir):
    versions_by_id = group_by_key(
        (
            text(event, "id"),
            (row["arrival_ts"], row["record_id"], *extract_sale(event)[1:]),
        )
        for row, event in parse_record_events(data_dir, once=True)
        if event.get("id") is not None
    )
    for sale_id, versions in versions_by_id.items():
        arrival_ts, record_id, region, amount = max(versions)
        yield sale_id, record_id, arrival_ts, region, amount


def stream_refund_matches(data_dir):
    events = parse_record_events(data_dir, once=True)
    events_by_id = group_by_key(
        (text(event, "id"), (row, event)) for row, event in events
    )
    for refund, event in events:
        if (ref_id := text(event, "ref_id")) is None:
            continue
        matches = [
            (row["record_id"], rules.amount(sale_event))
            for row, sale_event in events_by_id[ref_id]
            if row is not refund
            and 0 * HOUR <= refund["arrival_ts"] - row["arrival_ts"] <= 24 * HOUR
        ]
        for record_id, amount in matches or [(None, None)]:
            yield refund["record_id"], record_id, ref_id, rules.amount(event), amount


def stream_failure_alerts(data_dir):
    windows = defaultdict(list)
    for row in records(data_dir):
        arrival_ts = row["arrival_ts"]
        slide_start = arrival_ts.replace(
            minute=arrival_ts.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in range(4):
            window = row["producer"], slide_start - offset * HOUR / 4
            windows[window].append(rules.result(row["data"]) == "ProcessingFailed")
    for window, failed in windows.items():
        if sum(failed) >= 3 and sum(failed) * 5 >= len(failed):
            yield *window, len(failed), sum(failed), sum(failed) / len(failed)


def stream_unregistered_keys(data_dir):
    registered_keys = {name.lower() for name in get_registered_raw_types(data_dir)}
    arrival_times = group_by_key(
        ((row["producer"], key), row["arrival_ts"])
        for row, event in parse_record_events(data_dir)
        for key in event.keys() - registered_keys
    )
    return [
        (*key, len(times), min(times), max(times))
        for key, times in arrival_times.items()
    ]


def validate_raw_against_catalog(data_dir):
    compatible_types = {
        "bigint": {"integer"},
        "double": {"integer", "number"},
        "boolean": {"boolean"},
        "struct": {"object"},
        "array": {"array"},
    }
    allowed_types = {
        column["column_name"]: compatible_types[column["data_type"]] | {"null"}
        for column in read_table_rows(data_dir, "catalog_columns")
        if (column["db_name"], column["table_name"]) == ("raw_db", "raw_sales")
        and column["data_type"] in compatible_types
    }
    for row in read_table_rows(data_dir, "raw_lines"):
        event, line_key = rules.event(row["body"]), (row["object_key"], row["line_no"])
        if event is not None:
            mistyped_keys = sorted(
                key
                for key in allowed_types
                if rules.kind(event.get(key)) not in allowed_types[key]
            )
            yield *line_key, *(
                ("mistyped", ",".join(mistyped_keys))
                if mistyped_keys
                else ("valid", None)
            )
        elif row["body"].strip(" \t"):
            yield *line_key, "malformed", None


def apply_lake_retention(data_dir):
    sensitive_columns = {
        tuple(column[part].lower() for part in ("db_name", "table_name", "column_name"))
        for column in read_table_rows(data_dir, "catalog_columns")
        if column["is_sensitive"]
    }
    for row in curated(data_dir):
        is_expired = row["load_date"] < date(2025, 7, 1)
        yield tuple(
            (
                None
                if is_expired and ("curated_db", "sales", name) in sensitive_columns
                else row[name]
            )
            for name in (
                "id",
                "region",
                "sales",
                "customer_id",
                "email",
                "note",
                "load_date",
            )
        )
