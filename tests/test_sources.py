"""Tests for reading source files against a declared schema. All malformed files are synthetic."""

import gzip
import random
from collections import Counter
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterhouse.functions.cells import NULL_MARKERS
from meterhouse.sources import layouts
from meterhouse.sources.files import (
    MissingColumnsError,
    read_csv_lines,
    read_listed_files,
    read_source,
)
from meterhouse.tables import (
    DOUBLE,
    INT,
    RAW_TRIP_SCHEMA,
    RAW_ZONE_SCHEMA,
    TIME,
    columns,
)
from tests.samples import (
    NAN,
    create_arrow_table,
    at,
    create_df,
    collect_rows,
    collect_sorted_rows,
    trip,
    collect_column,
    write_trips_with_schema_drift,
    write_parquet,
)

HEADER = '"Zone",sheet,LocationID,Borough,service_zone'


@pytest.fixture(params=["whole file", "split file", "lines"])
def read_zones(request, spark, tmp_path):
    """Return a zone CSV reader backed by a whole file, a split file, or a DataFrame of lines."""

    def read(*lines: str):
        if request.param == "lines":
            numbered_lines = reversed(list(enumerate(lines, 5)))
            lines_df = create_df(
                spark, numbered_lines, "line_no long, line_text string"
            )
            return read_csv_lines(lines_df, RAW_ZONE_SCHEMA)
        path = tmp_path / "zones.csv"
        path.write_text("\r\n".join(lines), encoding="utf-8")
        return read_source(
            spark, str(path), RAW_ZONE_SCHEMA, "csv", request.param == "whole file"
        )

    return read


@pytest.fixture
def use_splits_of(spark):
    """Yield a function that sets the input split size in bytes for the rest of the test."""
    config_key = "spark.sql.files.maxPartitionBytes"
    yield lambda size: spark.conf.set(config_key, size)
    spark.conf.unset(config_key)


def test_rejects_missing_path_and_unsupported_format(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_source(spark, str(tmp_path / "absent"), RAW_TRIP_SCHEMA)
    with pytest.raises(ValueError, match="unsupported format 'json'"):
        read_source(
            spark, write_parquet(tmp_path / "trips", [trip()]), RAW_TRIP_SCHEMA, "json"
        )


def test_columns_match_by_exact_name_in_any_order(spark, tmp_path, caplog):
    table = create_arrow_table([trip()], RAW_TRIP_SCHEMA)
    reordered_table = table.select(RAW_TRIP_SCHEMA.names[::-1])
    pq.write_table(reordered_table.append_column("a note", [["x"]]), tmp_path / "a")
    pq.write_table(table.rename_columns({"Airport_fee": "airport_fee"}), tmp_path / "b")
    assert (
        read_source(spark, str(tmp_path / "a"), RAW_TRIP_SCHEMA).toArrow().equals(table)
    )
    assert "a note" in caplog.text
    with pytest.raises(MissingColumnsError, match="Airport_fee"):
        read_source(spark, str(tmp_path / "b"), RAW_TRIP_SCHEMA)


def test_parquet_converts_only_nan_and_empty_strings_to_null(spark, tmp_path):
    rows = [trip(fare_amount=NAN, store_and_fwd_flag=""), trip(store_and_fwd_flag="NA")]
    df = read_source(spark, write_parquet(tmp_path / "trips", rows), RAW_TRIP_SCHEMA)
    assert collect_rows(df, "fare_amount", "store_and_fwd_flag") == [
        (None, None),
        (10.0, "NA"),
    ]


def test_mismatched_parquet_types_are_cast_losslessly(spark, tmp_path):
    schema = columns(id=INT, amount=DOUBLE, moment=TIME)
    timestamp = at("2026-03-08 02:30")
    source_data = {
        "id": [12.0, NAN],
        "amount": [3, None],
        "moment": [timestamp.replace(tzinfo=UTC), None],
    }
    pq.write_table(pa.table(source_data), tmp_path / "good")
    pq.write_table(pa.table(source_data | {"id": [12.5, 1.0]}), tmp_path / "bad")
    converted_df = read_source(spark, str(tmp_path / "good"), schema)
    assert collect_rows(converted_df) == [(12, 3.0, timestamp), (None,) * 3]
    with pytest.raises(PySparkException, match="unreadable id"):
        read_source(spark, str(tmp_path / "bad"), schema).collect()


def test_csv_preserves_field_text_and_pads_short_rows_with_nulls(read_zones):
    lines = '"Pier, ""Old""",S1,1.0,North\\, core ', "", '#1,S1,"2"', " N/A,S1,,na,NONE"
    assert collect_sorted_rows(read_zones(HEADER, *lines)) == [
        (None, "na", " N/A", "NONE"),
        (1, "North\\", 'Pier, "Old"', " core "),
        (2, None, "#1", None),
    ]


def test_quoted_and_unquoted_null_markers_parse_as_null(read_zones):
    lines = [f'{marker},S1,{marker},"{marker}",Core' for marker in NULL_MARKERS]
    assert collect_rows(read_zones(HEADER, *lines)) == [
        (None, None, None, "Core")
    ] * len(lines)


def test_duplicate_csv_column_names_use_first_occurrence(read_zones):
    df = read_zones(
        "zone,Zone,LocationID,Borough,service_zone,Zone", "a,b,1,North,Core,c"
    )
    assert collect_rows(df) == [(1, "North", "b", "Core")]


@pytest.mark.parametrize(
    ("line", "cause"),
    [
        ("Pier,S1,1,North,Core,more", "surplus cells"),
        ("Pier,S1,1,North,Core,", "surplus cells"),
        ("Pier,S1,1.5,North,Core", "unreadable LocationID"),
        ("Pier,S1,one,North,Core", "unreadable LocationID"),
        ("Pier,S1,3000000000,North,Core", "unreadable LocationID"),
    ],
)
def test_single_malformed_csv_line_fails_read(read_zones, line, cause):
    with pytest.raises(PySparkException, match=cause):
        read_zones(HEADER, "Quay,S1,2,North,Core", line).collect()


def test_csv_requires_declared_columns_but_allows_zero_rows(read_zones):
    assert read_zones(HEADER).isEmpty()
    with pytest.raises(MissingColumnsError, match="Borough, Zone"):
        read_zones("LocationID,borough,service_zone", "1,North,Core")
    with pytest.raises(MissingColumnsError):
        read_zones()


def test_lookup_csv_supports_byte_order_mark_and_multiline_fields(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        f'{HEADER}\n"Old\nPier",S1,1,North,Core\n"New\nPier",S1,2\n', "utf-8-sig"
    )
    assert collect_rows(read_source(spark, str(path), RAW_ZONE_SCHEMA, "csv")) == [
        (1, "North", "Old\nPier", "Core"),
        (2, None, "New\nPier", None),
    ]


@pytest.mark.parametrize("others", [10, 100_000])
def test_reads_multiline_fields_regardless_of_file_size(spark, tmp_path, others):
    path = tmp_path / "zones.csv"
    filler_line = f"{'Quay' * 21},S1,2,North,Core\n"
    path.write_text(f'{HEADER}\n{filler_line * others}"Old\nPier",S1,1,North,Core\n')
    df = read_source(spark, str(path), RAW_ZONE_SCHEMA, "csv")
    assert collect_sorted_rows(df.groupBy("Zone").count()) == [
        ("Old\nPier", 1),
        ("Quay" * 21, others),
    ]


@pytest.mark.parametrize("name", ["Old Pier", "Old\nPier"])
def test_large_csv_partitions_are_bounded_by_split_size(
    spark, tmp_path, use_splits_of, name
):
    path = tmp_path / "zones.csv"
    records = [
        f'"{name}",S1,{location_id},North,Core\n' for location_id in range(1000, 2000)
    ]
    path.write_text("".join([f"{HEADER}\n", *records]))
    use_splits_of(100 * len(records[0]))
    df = read_source(spark, str(path), RAW_ZONE_SCHEMA, "csv")
    assert collect_sorted_rows(df) == [
        (location_id, "North", name, "Core") for location_id in range(1000, 2000)
    ]
    partition_counts_df = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(collect_column(partition_counts_df, "count")) <= 101


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_whole_and_split_csv_reads_return_same_rows_and_errors(
    spark, tmp_path, use_splits_of, line_end
):
    single_line_fields = [
        "",
        "7",
        '"7"',
        '""',
        "NA",
        '5" pipe',
        '"a,""b"""',
        '"a"b',
        '"a" ',
        "é\\",
        " 7 ",
    ]
    multiline_fields = [
        '"a\nb"',
        '"\n"',
        '"a,\n\n,b"',
        '"""\n"""',
        '"a\r\nb"',
        '"a\rb"',
        '"\n1,2\n"",3\n"',
    ]
    rng = random.Random(1)

    def generate_records(fields: list[str]) -> list[str]:
        return [",".join(rng.choices(fields, k=rng.randint(0, 6))) for _ in range(120)]

    lines_by_file = {
        "plain [50%]": ["", HEADER, *generate_records(single_line_fields), HEADER, ""],
        "broken [50%]": [
            "",
            HEADER,
            *generate_records(single_line_fields + multiline_fields),
            HEADER,
            "",
        ],
        "long": [
            HEADER,
            '"' + "Pier,S1,1\n" * 300 + '",S1,2',
            *generate_records(single_line_fields),
        ],
        "blanks": [HEADER, *generate_records(single_line_fields), " "],
        "stray": [
            HEADER,
            *generate_records(single_line_fields),
            "a\rb,S1,1",
            "c\nd,S1,2",
        ],
        "mixed": [
            HEADER,
            "\n".join(generate_records(single_line_fields)),
            *generate_records(single_line_fields),
        ],
        "unclosed": [
            HEADER,
            *generate_records(single_line_fields),
            'Pier,S1,1,North,"Core',
            "Quay,S1,2",
            "",
        ],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text(line_end.join(lines), "utf-8", newline="")

    def read_row_counts() -> Counter:
        file_layouts = layouts.read_file_layouts(spark, [tmp_path.as_uri()], "csv")
        return Counter(
            collect_rows(read_listed_files(file_layouts, RAW_ZONE_SCHEMA, "csv"))
        )

    whole_file_counts = read_row_counts()
    use_splits_of(400)
    assert read_row_counts() == whole_file_counts


@pytest.mark.parametrize("extra", ["sheet", '"map\nsheet"'])
def test_split_csv_read_drops_only_header(spark, tmp_path, use_splits_of, extra):
    header = f"{extra},LocationID,Borough,Zone,service_zone\n"
    (tmp_path / "large.csv").write_text(
        header + "S1,1,North,Pier,Core\n" * 100, "utf-8-sig"
    )
    (tmp_path / "small.csv").write_text(header + "S1,2,North,Quay,Core\n", "utf-8")
    use_splits_of(400)
    df = read_source(spark, str(tmp_path), RAW_ZONE_SCHEMA, "csv")
    pier_row = (1, "North", "Pier", "Core")
    quay_row = (2, "North", "Quay", "Core")
    assert collect_sorted_rows(df) == [pier_row] * 100 + [quay_row]


def test_each_csv_file_in_directory_uses_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Pier,Core\n"
    )
    reordered_csv = b"LocationID,Zone,Borough,service_zone\n2,Quay,North,Core\n"
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(reordered_csv))
    df = read_source(spark, str(tmp_path), RAW_ZONE_SCHEMA, "csv")
    assert collect_sorted_rows(df) == [
        (1, "North", "Pier", "Core"),
        (2, "North", "Quay", "Core"),
    ]
    (tmp_path / "c.csv").write_text("LocationID,Borough,service_zone\n")
    with pytest.raises(MissingColumnsError, match=r"Zone in \S*/c.csv$"):
        read_source(spark, str(tmp_path), RAW_ZONE_SCHEMA, "csv")


@pytest.mark.parametrize("opens_directly", [True, False])
def test_each_parquet_file_in_directory_is_validated_and_cast(
    spark, tmp_path, monkeypatch, opens_directly
):
    monkeypatch.setattr(layouts, "_arrow_can_open", lambda glob: opens_directly)
    write_parquet(tmp_path / "a.parquet", [trip()])
    write_trips_with_schema_drift(tmp_path / "late [50%] {é}/b.parquet", [trip()])
    actual_table = read_source(spark, str(tmp_path), RAW_TRIP_SCHEMA).toArrow()
    assert actual_table.equals(create_arrow_table([trip()] * 2, RAW_TRIP_SCHEMA))
    write_trips_with_schema_drift(
        tmp_path / "c.parquet", [trip()], without="fare_amount"
    )
    with pytest.raises(MissingColumnsError, match=r"fare_amount in \S*/c.parquet$"):
        read_source(spark, str(tmp_path), RAW_TRIP_SCHEMA)
