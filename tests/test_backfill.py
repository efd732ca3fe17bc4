"""Missing descriptions: the rule in plain Python, untouched columns, and a second run."""

from __future__ import annotations

import pandas as pd
import pytest

from brute import WS
from listingflow.operators import backfill
from listingflow.plans import store
from listingflow.sources import tables


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_descriptions_come_from_the_first_useful_record(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    first: dict[str, tuple] = {}
    for row in pd.read_parquet(f"{data_dir}/job_records.parquet").sort_values("record_id").itertuples():
        nodes = [] if row.description is None else [n for n in row.description if n is not None]
        if isinstance(row.url, str) and any(n.strip(WS) for n in nodes):
            first.setdefault(row.url.strip(WS), (row.record_id, "\n".join(n.strip(WS) for n in nodes)))
    want = {}
    for row in pd.read_parquet(f"{data_dir}/stored_jobs.parquet").itertuples():
        if isinstance(row.description, str):
            want[row.id] = (row.url, row.description, None)
        else:
            number, description = first.get(row.url, (None, None))
            want[row.id] = (row.url, description, number)
    found = {r.id: (r.url, r.description, r.filled_from) for r in store.backfill_descriptions(spark, data_dir).collect()}
    assert found == want
    assert any(number is not None for *_, number in want.values())


def test_a_second_run_fills_nothing_and_other_columns_stay(spark, small_dir):
    stored, records = tables.stored_jobs(spark, small_dir), tables.job_records(spark, small_dir)
    completed = backfill.with_corrections(stored, backfill.description_corrections(stored, records)).cache()
    same = [c for c in stored.columns if c not in ("description", "additional_contacts")]
    assert completed.select(same).exceptAll(stored.select(same)).isEmpty() and completed.count() == stored.count()
    assert backfill.description_corrections(completed, records).isEmpty()
