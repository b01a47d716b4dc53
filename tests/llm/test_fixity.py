import gzip
import shutil
from datetime import UTC, datetime

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillbook.llm.fixity import (
    audit_replicas,
    find_mismatched_leaves,
    build_merkle_levels,
)
from tillbook.llm.warc import index_archives, read_archives, write_archives
from tillbook.plans.staging import stage

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    pages = table(
        spark,
        [
            (page_id, f"http://a.test/{page_id}", generate_text(page_id, 40))
            for page_id in range(300)
        ],
        PAGES_SCHEMA,
    )
    return folder, write_archives(pages, str(folder), CAPTURED_AT, file_bytes=15_000)


def test_edge_case_pages_round_trip(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(1, 400_000),
    ]
    rows = [
        (page_id, f"http://a.test/é {page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    pages = table(
        spark, [*rows, rows[3], (None, None, None), (-1, "", "")], PAGES_SCHEMA
    )
    manifest = write_archives(
        add_conflicting_columns(pages), str(tmp_path), CAPTURED_AT
    )
    assert collect_sorted_rows(
        read_archives(manifest, str(tmp_path))
    ) == collect_sorted_rows(pages)
    assert collect_sorted_rows(
        index_archives(spark, str(tmp_path))
    ) == collect_sorted_rows(manifest)


def test_writes_standard_warc_records_idempotently(spark, tmp_path):
    pages = table(spark, [(7, "http://a.test/\r\nX: y", "<p>é</p>")], PAGES_SCHEMA)
    for _ in range(2):
        write_archives(pages, str(tmp_path), CAPTURED_AT)
    (file,) = tmp_path.iterdir()
    record = gzip.decompress(file.read_bytes()).decode()
    assert record.startswith(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (
        "WARC-Date: 2026-01-01T00:00:00Z\r\nWARC-Target-URI: http://a.test/%0D%0AX: y\r\n"
        in record
    )
    assert record.endswith("Content-Length: 9\r\n\r\n<p>é</p>\r\n\r\n")


def test_audit_locates_every_corruption_type(
    spark, archive, tmp_path, without_broadcasts
):
    source_dir, manifest = archive
    replicas = {
        name: shutil.copytree(source_dir, tmp_path / name) for name in ("east", "west")
    }
    files = sorted(source_dir.iterdir(), key=lambda file: -file.stat().st_size)

    # Simulate corruption in the test replicas.
    def corrupt_file(replica, file, mutate):
        (replicas[replica] / file.name).write_bytes(mutate(file.read_bytes()))

    corrupt_file(
        "east", files[0], lambda data: b"?" + data[1:9000] + b"??" + data[9002:]
    )
    corrupt_file("west", files[0], lambda data: b"?" + data[1:])
    corrupt_file("east", files[1], lambda data: data[:-1000])
    corrupt_file("west", files[2], lambda data: data + b"left over")
    (replicas["west"] / files[3].name).unlink()

    def read_byte_range(folder, file, offset, length):
        return (
            (folder / file).read_bytes()[offset : offset + length]
            if (folder / file).exists()
            else None
        )

    expected = [
        ("west", files[2].name, files[2].stat().st_size, 9, None, "appended", ["east"])
    ]
    for *location, page_id in collect_sorted_rows(
        manifest, "file", "offset", "length", "page_id"
    ):
        replica_bytes = {
            name: read_byte_range(folder, *location)
            for name, folder in replicas.items()
        }
        intact_replicas = [
            name
            for name in replicas
            if replica_bytes[name] == read_byte_range(source_dir, *location)
        ]
        for name in replica_bytes.keys() - intact_replicas:
            corruption_type = (
                "missing"
                if replica_bytes[name] is None
                else (
                    "truncated" if len(replica_bytes[name]) < location[2] else "altered"
                )
            )
            expected.append(
                (name, *location, page_id, corruption_type, intact_replicas)
            )
    findings = audit_replicas(
        manifest, {name: str(folder) for name, folder in replicas.items()}, fan_out=4
    )
    assert collect_sorted_rows(findings.drop("record")) == sorted(expected)
    assert {row[5] for row in expected} == {
        "altered",
        "truncated",
        "missing",
        "appended",
    }


def test_intact_replica_passes_audit_despite_extra_manifest_rows_and_columns(
    spark, archive
):
    folder, manifest = archive
    noisy_manifest = manifest.union(manifest).unionByName(
        table(spark, [(5,)], "record long"), allowMissingColumns=True
    )
    assert (
        collect_sorted_rows(
            audit_replicas(
                add_conflicting_columns(noisy_manifest), {"only": folder.as_uri()}
            )
        )
        == []
    )


def test_merkle_traversal_visits_one_node_per_level_for_single_corrupt_leaf(spark):
    leaves = [(replica, "f", node, str(node)) for replica in "ab" for node in range(64)]
    leaves[27] = ("a", "f", 27, "bad")
    levels = build_merkle_levels(
        table(spark, leaves, "replica string, file string, node long, digest string"), 4
    )
    visited = []

    def record_and_stage(nodes):
        visited.append(collect_sorted_rows(nodes, "node"))
        return stage(nodes)

    assert collect_sorted_rows(
        find_mismatched_leaves(levels, 4, record_and_stage), "replica", "node"
    ) == [("a", 27), ("b", 27)]
    assert visited == [[(0,)], [(1,)], [(6,)], [(27,)]]


def test_handles_empty_input(spark, tmp_path):
    manifest = write_archives(
        table(spark, [], PAGES_SCHEMA), str(tmp_path), CAPTURED_AT
    )
    assert list(tmp_path.iterdir()) == []
    assert collect_sorted_rows(read_archives(manifest, str(tmp_path))) == []
    assert collect_sorted_rows(audit_replicas(manifest, {"only": str(tmp_path)})) == []
