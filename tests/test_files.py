"""Tests for loading the city CSV and JSON exports. The malformed files are synthetic."""

import json
from datetime import datetime

from aqcast.plans.files import load_city_catalog, load_exports
from tests.builders import collect_sorted
from tests.compare import read_committed_rows


def exports(tmp_path, files: dict[str, str]) -> tuple[str, str]:
    """Write the files and a manifest mapping each to city 7; return the directory and manifest paths."""
    export_dir = tmp_path / "exports"
    manifest = tmp_path / "manifest.csv"
    export_dir.mkdir()
    for name, text in files.items():
        (export_dir / name).write_bytes(text.encode())
    manifest.write_text(
        "file_name,id_location\n" + "".join(f"{name},7\n" for name in files)
    )
    return str(export_dir), str(manifest)


def test_loads_city_csv_without_line_numbers(spark, tmp_path):
    lines = [
        "localita,prov,id_localita,lat,long",
        "Valdoria,VD,1,45.1,9.2",
        '" Borgo ""Alto"", al Lago ",,2,"45,1", 9e0 ',
        "Nowhere,VD,,1,1",
        "Valdoria Nuova,vd,1,-90,180",
    ]
    (tmp_path / "cities.csv").write_bytes("\r\n".join(lines).encode())
    catalog_df = load_city_catalog(
        spark, f"{tmp_path}/cities.csv", tmp_path / "out", numbered=False
    )
    assert collect_sorted(catalog_df, *catalog_df.columns) == [
        (1, "Valdoria Nuova", "vd", -90.0, 180.0, True, 2),
        (2, ' Borgo "Alto", al Lago ', None, None, 9.0, False, 1),
    ]
    assert [
        row["line_no"]
        for row in read_committed_rows(tmp_path / "out", "quarantine/city_lines")
    ] == [4]


def test_loads_air_exports_and_quarantines_malformed_files(spark, tmp_path):
    readings = [
        {
            "aqi": 40,
            "co": 1,
            "datetime": "2024-03-31:2",
            "timestamp_local": "2024-03-31T02:00:00",
        },
        None,
        {"aqi": 40.5, "co": "1", "o3": 2.5, "timestamp_local": "2024-03-31T02:00:00.5"},
        17,
    ]
    text = json.dumps({"city_name": "Forlù", "data": readings}, indent=1).replace(
        "\n", "\r\n"
    )
    files = {
        "a b+c.json": text,
        "cut.json": text[:-9],
        "empty.json": "",
        "error.json": '{"e": 1}',
    }
    export_dir, manifest = exports(tmp_path, files)
    loaded_df = load_exports(spark, export_dir, "air", manifest, tmp_path / "out")

    dst_gap_hour = datetime(2024, 3, 31, 2)
    source_metadata = collect_sorted(loaded_df, "file_name", "id_location", "city_name")
    assert set(source_metadata) == {("a b+c.json", 7, "Forlù")}
    assert collect_sorted(loaded_df, "hour_ts", "local_ts", "aqi", "co", "o3") == [
        (dst_gap_hour, dst_gap_hour, 40, 1.0, None),
        (None, None, None, None, None),
        (None, None, None, None, 2.5),
        (None, None, None, None, None),
    ]
    quarantined = read_committed_rows(tmp_path / "out", "quarantine/air_exports")
    assert sorted(row["file_name"] for row in quarantined) == [
        "cut.json",
        "empty.json",
        "error.json",
    ]


def test_loads_weather_exports_and_quarantines_malformed_files(spark, tmp_path):
    hour = {"data": "2024-03-01", "hour": 5}
    hour |= {"precipitazioni": 0.2, "prob_prec": "30", "wind": " 1.6"}
    days = [[], [hour, hour | {"hour": "24", "wind": "1,6"}]]
    files = {
        "good.json": days,
        "hole.json": [*days, None],
        "flat.json": [hour],
        "bare.json": hour,
    }
    export_dir, manifest = exports(
        tmp_path, {name: json.dumps(value) for name, value in files.items()}
    )
    loaded_df = load_exports(spark, export_dir, "weather", manifest, tmp_path / "out")

    assert collect_sorted(loaded_df, *loaded_df.columns) == [
        ("good.json", 1, 0, 7, datetime(2024, 3, 1, 5), 0.2, 30.0, 1.6),
        ("good.json", 1, 1, 7, None, 0.2, 30.0, None),
    ]
    assert len(read_committed_rows(tmp_path / "out", "quarantine/weather_exports")) == 3
