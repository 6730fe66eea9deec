import io
import zipfile
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from linklake.jobs import lake, runs
from linklake.operators.archives import inspect_archive, inspect_stored_archives
from linklake.plans.workspace import Workspace
from linklake.sources.folder import CHUNK_BYTES
from tests.support import (
    T0,
    assert_rows,
    digest,
    read_files,
    make_df,
    collect_rows,
    read_table_rows,
    write_dataset,
    zip_bytes,
)

VALID_ZIP = zip_bytes(
    ("d/", b""), ("d/ñ.txt", b"text" * 50), compression=zipfile.ZIP_DEFLATED
)
FILES_SCHEMA = "key string, content binary"
HEADER = b"rubro;puerto;kilos;monto\n"


def extract_members(content):
    """Return (position, name, bytes) for each file in a ZIP, or None if the ZIP is invalid."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = enumerate(archive.infolist(), 1)
            members = [(n, entry.filename, archive.read(entry)) for n, entry in entries]
    except Exception:
        return None
    return (
        [m for m in members if not m[1].endswith("/")]
        if content.startswith(b"PK")
        else None
    )


def expected_verdict(name, content):
    if set(name) & set("/\\\0") or len(name.encode()) > 255:
        return "unsafe_name"
    if not content:
        return "no_file" if content is None else "empty"
    if not content.startswith(b"PK"):
        return "not_zip"
    return "corrupt" if extract_members(content) is None else "valid"


# These invalid archives are synthetic.
@pytest.mark.parametrize(
    ("content", "verdict"),
    [
        pytest.param(b"", "empty", id="empty"),
        pytest.param(b"junk" + VALID_ZIP, "not_zip", id="prefixed"),
        pytest.param(VALID_ZIP[:-10], "corrupt", id="cut"),
        pytest.param(
            zip_bytes(("a", b"data")).replace(b"data", b"date"), "corrupt", id="spoilt"
        ),
    ],
)
def test_classifies_invalid_archives(content, verdict):
    assert inspect_archive(io.BytesIO(content)) == (verdict, None)


def test_directory_entries_are_numbered_but_not_listed():
    member = (2, "d/ñ.txt", 200, digest(b"text" * 50))
    assert inspect_archive(io.BytesIO(VALID_ZIP)) == ("valid", [member])
    assert inspect_archive(io.BytesIO(zip_bytes())) == ("valid", [])


def test_inspects_stored_archives_of_any_size(spark, workspace):
    # All archives here are synthetic, including the truncated one.
    large = zip_bytes(("big", bytes(3 * CHUNK_BYTES)), ("small", b"x"))
    files = make_df(
        spark,
        [("none", zip_bytes()), ("large", large), ("cut", large[:-9])],
        FILES_SCHEMA,
    )
    workspace.staging.unpack(files, "key")

    inspected = inspect_stored_archives(files.select("key"), workspace.staging, "key")

    actual = {
        key: values
        for key, *values in collect_rows(inspected, "key", "verdict", "members.n_bytes")
    }
    assert actual == {
        "none": ["valid", []],
        "large": ["valid", [3 * CHUNK_BYTES, 1]],
        "cut": ["corrupt", None],
    }


def test_archive_members_match_extracted_files(dataset):
    expected = [
        (lake_object["lake_path"], position, name, len(content), digest(content))
        for lake_object in read_table_rows(dataset[1], "lake_objects")
        for position, name, content in extract_members(lake_object["content"]) or []
    ]
    assert_rows(lake.archive_members(*dataset), expected)


def test_publishes_only_valid_archives(dataset, tmp_path):
    spark, data_dir = dataset
    staged = {
        row["staging_path"]: row["content"]
        for row in read_table_rows(data_dir, "staging_files")
    }
    valid, rejected, objects = [], [], {}
    for row in sorted(
        read_table_rows(data_dir, "file_ledger"), key=lambda row: row["id"]
    ):
        name, content = row["name"], staged.get(row["staging_path"])
        if row["status"] != "staged" or not name.lower().endswith(".zip"):
            continue
        if (verdict := expected_verdict(name, content)) == "valid":
            sizes = [len(member[2]) for member in extract_members(content)]
            valid.append(
                (row["id"], name, verdict, len(sizes), sum(sizes), f"raw/{name}")
            )
            objects[f"raw/{name}"] = content
        else:
            rejected.append((row["id"], name, verdict))

    verdicts = runs.publish_valid_archives(spark, data_dir, str(tmp_path))

    assert_rows(verdicts, valid + [(*row, None, None, None) for row in rejected])
    assert read_files(tmp_path / "lake") == objects
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine/*")
    assert_rows(quarantine.select("id", "name", "verdict"), rejected)
    statuses = dict(
        collect_rows(Workspace.at(spark, str(tmp_path)).ledger.read(), "id", "status")
    )
    assert all(statuses[row[0]] != "staged" for row in valid + rejected)


def test_market_segments_match_aggregates_over_deduplicated_files(spark, sample_dir):
    files = {
        content
        for lake_object in read_table_rows(sample_dir, "lake_objects")
        for _, name, content in extract_members(lake_object["content"]) or []
        if name.endswith(".csv")
    }
    counts = Counter()
    weights = Counter()
    amounts = defaultdict(Counter)
    for line in (
        line for content in files for line in content.decode().splitlines()[1:]
    ):
        tariff_code, port, kilos, amount = line.split(";")
        counts[tariff_code[:2]] += 1
        weights[tariff_code[:2]] += int(kilos)
        amounts[tariff_code[:2]][port] += Decimal(amount)

    expected = []
    for segment, port_amounts in amounts.items():
        total, kilos = port_amounts.total(), weights[segment]
        shares = [float(amount / total) for amount in port_amounts.values()]
        top_port = min(port_amounts, key=lambda port: (-port_amounts[port], port))
        metrics = max(shares), sum(share**2 for share in shares), float(total / kilos)
        expected.append(
            (segment, counts[segment], kilos, float(total), top_port, *metrics)
        )
    assert_rows(lake.market_segments(spark, sample_dir), expected)


def test_malformed_lines_are_flagged_and_duplicate_files_count_once(spark, tmp_path):
    # The shipments, malformed line and truncated archive are synthetic.
    text = HEADER + b"0101;a;2;3.00\r\n\n0102;b;many;1\n0103;b;2;1.00"
    archive = zip_bytes(("notes.txt", b"x\ny"), ("F.CSV", text))
    objects = {
        "raw/a": archive,
        "raw/copy": archive,
        "raw/cut": archive[:-5],
        "raw/none": b"",
    }
    data_dir = write_dataset(
        tmp_path, lake_objects=[(*item, T0) for item in objects.items()]
    )

    shipments = lake.archive_shipments(spark, data_dir)

    lines = [
        (2, "0101", "a", 2, Decimal(3), None),
        (4, "0102", "b", None, Decimal(1), "0102;b;many;1"),
        (5, "0103", "b", 2, Decimal(1), None),
    ]
    keys = ["raw/a", "raw/copy"]
    assert_rows(
        shipments, [(key, 2, digest(text), *line) for key in keys for line in lines]
    )
    assert_rows(
        lake.market_segments(spark, data_dir),
        [("01", 2, 4, 4.0, "a", 0.75, 0.625, 1.0)],
    )
