"""Pure-Python reference implementations of the merge and loader, written to be easy to verify."""

from blotter.schemas import RECORD_FIELDS


def nulls_first_key(*values) -> tuple:
    return tuple((value is not None, value) for value in values)


def as_stored(record: dict) -> dict:
    return {name: record[name] for name in RECORD_FIELDS}


def group_by_day(changes: list[dict]) -> dict:
    days = sorted({record["batch_date"] for record in changes})
    return {
        day: [record for record in changes if record["batch_date"] == day]
        for day in days
    }


def merge(table: list[dict], batch: list[dict]) -> tuple[list[dict], int, int]:
    """Upsert a batch and return the merged table with the inserted and updated row counts."""
    sorted_batch = sorted(
        batch, key=lambda r: nulls_first_key(r["updated_on"], r["id"], r["change_id"])
    )
    latest_by_case = {
        r["case_number"]: r for r in sorted_batch if r["case_number"] is not None
    }

    merged, n_updated = [], 0
    for row in table:
        latest = latest_by_case.get(row["case_number"], {})
        target_ts = row["updated_on"]
        source_ts = latest.get("updated_on")
        is_newer = (
            target_ts is not None and source_ts is not None and source_ts > target_ts
        )
        merged.append(as_stored(latest) if is_newer else row)
        n_updated += is_newer

    target_keys = {row["case_number"] for row in table} - {None}
    inserted = [
        as_stored(record)
        for record in batch
        if record["case_number"] not in target_keys
    ]
    return merged + inserted, len(inserted), n_updated


def expected_load_log(changes: list[dict]) -> list[tuple]:
    """Return the expected log entry for each batch date, starting with no target table."""
    table, log = [], []
    for day, batch in group_by_day(changes).items():
        update_times = [row["updated_on"] for row in table if row["updated_on"]]
        if update_times:
            cursor = max(update_times).replace(microsecond=0)
            fetched = [
                r for r in batch if r["updated_on"] and r["updated_on"] >= cursor
            ]
            table, n_inserted, n_updated = merge(table, fetched)
            run = (
                "incremental",
                f"{cursor.isoformat()}.000",
                len(fetched),
                n_inserted,
                n_updated,
            )
        else:
            table = [as_stored(record) for record in batch]
            run = ("full", None, len(table), len(table), 0)
        log.append((day, *run, len(table), sum(row["arrest"] is True for row in table)))
    return log
