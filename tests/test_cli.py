"""End-to-end CLI tests, from raw text files to query results."""

import json

import pyarrow.parquet as pq
import pytest

from flightmart.cli import main
from flightmart.schemas import WEATHER_RESPONSES, ZONE_POLYGONS
from flightmart.warehouse.store import Warehouse
from tests.builders import make_arrow_table, make_flight, make_flight_csv, make_timezone

AIRPORTS_CSV = """\
id,type,name,latitude_deg,longitude_deg,iso_country,iso_region,municipality,iata_code
1,large_airport,"Alton Field, North",35,-95,US,US-XA,Alton,AAA
2,small_airport,Bolton Strip,36,-96,US,US-XB,Bolton,BBB
"""


@pytest.fixture
def sources(tmp_path) -> list[str]:
    (tmp_path / "flights").mkdir()
    (tmp_path / "flights" / "a.csv").write_text(
        make_flight_csv([make_flight(), make_flight(), make_flight(arr_delay=30)])
    )
    (tmp_path / "airlines").write_text("iata_code^name\nQA^Quill Air\n")
    (tmp_path / "airports").write_text(AIRPORTS_CSV)
    pq.write_table(
        make_arrow_table(ZONE_POLYGONS, [make_timezone()]), tmp_path / "zones"
    )
    return [
        f"--{name}={tmp_path / name}"
        for name in ("flights", "airlines", "airports", "zones")
    ]


def test_loading_invalid_file_into_adopted_tables_exits_nonzero(
    spark, odd_data, tmp_path
):
    assert main(["create", str(tmp_path), "--adopt", odd_data]) == 0
    assert not Warehouse(spark, str(tmp_path)).dates.read().isEmpty()
    assert main(["load-tables", odd_data, str(tmp_path)]) == 1


def test_runs_query_by_name(spark, odd_data, capsys):
    assert main(["query", "pending_files", odd_data]) == 0
    assert "z_waiting.csv" in capsys.readouterr().out
