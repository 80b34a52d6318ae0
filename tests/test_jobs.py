"""Jobs whose result no statement covers, against plain Python over the same rows."""

import json
from collections import Counter, defaultdict

from meteostar import schemas as S
from meteostar.functions.text import CONTROL_AND_SPACE
from meteostar.jobs import feed, reports
from meteostar.tables import read_table

clean = lambda v: (v or "").strip(CONTROL_AND_SPACE) or None


def test_payload_holds_the_clean_values_of_its_row(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [r.asDict() for r in read_table(spark, root, "feed_rows").collect()]
    expected = Counter(json.dumps({c: clean(r[c]) for c in S.SNAPSHOT_COLUMNS if clean(r[c]) is not None} | {"load_execution_id": "RUN_1"},
                                  sort_keys=True) for r in rows)
    assert Counter(json.dumps(json.loads(r["payload"]), sort_keys=True) for r in feed.row_to_json(spark, root, "RUN_1").collect()) == expected


def test_estimated_station_counts_are_close(spark, data_dir):
    root, stations, rows = f"{data_dir}/sf0.01", defaultdict(set), Counter()
    for r in read_table(spark, root, "feed_rows").select("file_name", "location_name").collect():
        rows[r["file_name"]] += 1
        stations[r["file_name"]].add(clean(r["location_name"]))
    found = {r["file_name"]: r for r in reports.approx_station_count_per_day(spark, root).collect()}
    assert {name: r["rows"] for name, r in found.items()} == rows
    assert all(abs(r["stations"] - len(stations[name] - {None})) <= 0.03 * len(stations[name]) for name, r in found.items())
