"""File sources and sinks on small hand-made folders: inventory, packing, codecs, routed,
bucketed and compressed writes, and the file jobs end to end."""

from __future__ import annotations

import bz2
import gzip
import os
from collections import Counter

import pytest

from linemill.plans import logs, text, traffic
from linemill.sources import files as FS
from linemill.sources.text import scan_lines, scan_with_file_name

FILES = {"_b.txt": b"x\n", ".c": b"", "_sub/d.txt": b"y", "_sub/.e/f.gz": gzip.compress(b"z"), "a.txt": b"one\ntwo\n", "sub/b c+d.bin": b"\x00\xff\x10", "empty.txt": b"", "sub/é.txt.gz": gzip.compress(b"zip\n"), "z.bz2": bz2.compress(b"\x00raw")}


def _make(folder, files):
    for rel, data in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


def _read_text_folder(folder):
    lines = []
    for root, _, names in sorted(os.walk(folder)):
        for name in sorted(names):
            if name.startswith(("part-",)) and not name.endswith(".crc"):
                with open(os.path.join(root, name), "rb") as fh:
                    raw = fh.read()
                if name.endswith(".bz2"):
                    raw = bz2.decompress(raw)
                lines.extend(raw.decode("utf-8").splitlines())
    return lines


def test_inventory_and_whole_files(spark, scratch):
    src = os.path.join(scratch, "in put+é%20")
    _make(src, FILES)
    inv = {r.path: r.length for r in FS.file_inventory(spark, src).collect()}
    assert inv == {k: len(v) for k, v in FILES.items()}
    whole = {r.path: bytes(r.content) for r in FS.scan_whole_files(spark, src).collect()}
    assert whole == FILES


def test_pack_round_trip_and_refuse_existing(spark, scratch):
    src = os.path.join(scratch, "in")
    _make(src, FILES)
    out = os.path.join(scratch, "packed")
    FS.pack_files(spark, src, out)
    back = FS.read_packed(spark, out).collect()
    assert {r.path: bytes(r.content) for r in back} == FILES
    assert [r.path for r in back] == sorted(FILES)
    with open(os.path.join(out, "part-00000"), "rb") as fh:
        assert fh.read(3) == b"SEQ"
    with pytest.raises(Exception):
        FS.pack_files(spark, src, out)


def test_decompress_by_extension(spark, scratch):
    src = os.path.join(scratch, "in")
    _make(src, FILES)
    out = os.path.join(scratch, "plain")
    got = {r.path: bytes(r.content) for r in FS.run_decompress_files(spark, src, out).collect()}
    assert got == {"sub/é.txt": b"zip\n", "z": b"\x00raw", "_sub/.e/f": b"z"}
    with open(os.path.join(out, "sub", "é.txt"), "rb") as fh:
        assert fh.read() == b"zip\n"


@pytest.mark.parametrize("codec,ext", [("bzip2", ".bz2"), ("gzip", ".gz"), ("deflate", ".deflate")])
def test_compress_round_trip(spark, scratch, codec, ext):
    src = os.path.join(scratch, "in")
    _make(src, {"x.log": "a\n\nb b\nä\r\nlast".encode("utf-8")})
    out = os.path.join(scratch, "out")
    FS.compress_dataset(spark, src, out, codec)
    assert any(n.endswith(ext) for n in os.listdir(out))
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(["a", "", "b b", "ä", "last"])


def test_decompress_dataset_mixed_codecs(spark, scratch):
    src = os.path.join(scratch, "in")
    _make(src, {"a.log.gz": gzip.compress(b"x\ny\n"), "b.log.bz2": bz2.compress(b"z\n"), "c.log": b"w\n"})
    out = os.path.join(scratch, "plain")
    FS.decompress_dataset(spark, src, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["w", "x", "y", "z"]
    assert not any(n.endswith((".gz", ".bz2")) for n in os.listdir(out))


def test_file_names_are_decoded(spark, scratch):
    src = os.path.join(scratch, "in")
    _make(src, {"a b+c%d é.txt": b"x\ny\n", "plain.txt": b"\n"})
    got = sorted((r.file_name, r.line) for r in scan_with_file_name(spark, src).collect())
    assert got == [("a b+c%d é.txt", "x"), ("a b+c%d é.txt", "y"), ("plain.txt", "")]


def test_every_line_is_kept_whatever_the_file_is_called(spark, scratch):
    src = os.path.join(scratch, "in")
    long = b"line\n" * 2_000_000
    _make(src, {"_a.txt": b"x\n\ny", ".b.gz": gzip.compress(b"z\n"), "c.txt": b"w\n", "_long": long, "_sub/d": b"v\n"})
    found = Counter(map(tuple, scan_with_file_name(spark, src, every_file=True).groupBy("file_name", "line").count().collect()))
    assert found == Counter([("_a.txt", "x", 1), ("_a.txt", "", 1), ("_a.txt", "y", 1), (".b.gz", "z", 1), ("c.txt", "w", 1), ("_long", "line", 2_000_000)])
    assert scan_lines(spark, src).count() == 1
    assert scan_lines(spark, src, recursive=True, every_file=True).filter("line = 'v'").count() == 1
    out = os.path.join(scratch, "out")
    FS.compress_dataset(spark, src, out)
    # what a job wrote reads back without the records it keeps beside its lines
    assert scan_lines(spark, out, every_file=True).count() == 2_000_005


def test_word_count_job_writes_and_refuses(spark, scratch):
    src = os.path.join(scratch, "docs")
    _make(src, {"a.txt": b"red fox red \nRed  fox\n", "b.txt": b"fox x--y\n\n  \n"})
    out = os.path.join(scratch, "wc")
    text.run_word_count_job(spark, src, out)
    got = dict(line.split("\t") for line in _read_text_folder(out))
    assert got == {"red": "2", "fox": "3", "Red": "1", "x--y": "1", "": "2"}
    with pytest.raises(Exception):
        text.run_word_count_job(spark, src, out)


def test_two_stage_index_job(spark, scratch):
    src = os.path.join(scratch, "docs")
    _make(src, {"a.txt": b"red fox red \nRed  fox\n", "b.txt": b"fox x--y\tz\n"})
    counts, index = os.path.join(scratch, "counts"), os.path.join(scratch, "index")
    text.run_term_file_count_job(spark, src, counts)
    text.run_inverted_index_job(spark, counts, index)
    got = {line.split("\t", 1)[0]: line for line in _read_text_folder(index) if not line.startswith("x--y")}
    assert got["fox"] == "fox\ta.txt-->2\tb.txt-->1"
    assert "x--y\tz\tb.txt-->1" in _read_text_folder(index)


def test_traffic_jobs_write_buckets_in_order(spark, scratch):
    src = os.path.join(scratch, "flow")
    lines = [
        "1\t13600000001\t10.0.0.1\ta.example\t100\t200\t200",
        "2\t13600000001\t10.0.0.1\t10\t20\t200",
        "3\t13600000002\t10.0.0.2\t\t400\t100\t200",
        "4\t13700000003\t10.0.0.3\t30\t300\t404\t",
        "5\t15000000004\t10.0.0.4\t1\t2\t200",
        "6\tbad",
    ]
    _make(src, {"flow-gw000-20260301-00.log": ("\n".join(lines) + "\n").encode()})
    out = os.path.join(scratch, "ranked")
    traffic.run_flow_sorted_by_prefix_job(spark, src, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("bucket=")) == ["bucket=0", "bucket=1", "bucket=4"]
    assert _read_text_folder(os.path.join(out, "bucket=0")) == ["13600000002\t400\t100\t500", "13600000001\t110\t220\t330"]
    report = os.path.join(scratch, "report")
    traffic.run_traffic_report(spark, src, report)
    assert sorted(d for d in os.listdir(report) if not d.startswith(".")) == ["by_prefix", "ranked", "rejected", "top10", "totals"]
    assert _read_text_folder(os.path.join(report, "rejected")) == ["flow-gw000-20260301-00.log\ttoo_few_fields\t6\tbad"]
    assert _read_text_folder(os.path.join(report, "top10"))[0] == "13600000002\t400\t100\t500"
    with pytest.raises(FileExistsError):
        traffic.run_traffic_report(spark, src, report)


def test_route_and_compressed_log_jobs(spark, scratch):
    src = os.path.join(scratch, "urls")
    _make(src, {"u.txt": b"http://shop.example\nhttp://SHOP.example\n\n"})
    out = os.path.join(scratch, "routes")
    logs.run_url_route_job(spark, src, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=other", "route=shop"]
    assert _read_text_folder(os.path.join(out, "route=shop")) == ["http://shop.example"]
    logsrc = os.path.join(scratch, "log")
    _make(logsrc, {"access.log": b"h2 GET /b 404 0\nh1 GET / 200 5\nh0 GET /a 500 1\n"})
    out = os.path.join(scratch, "non200")
    counters = logs.run_log_non200_job(spark, logsrc, out)
    assert counters == {("logValid", "true"): 1, ("logValid", "false"): 2}
    assert all(n.endswith(".bz2") for n in os.listdir(out) if n.startswith("part-"))
    assert _read_text_folder(out) == ["h0 GET /a 500 1", "h2 GET /b 404 0"]


def test_a_container_of_several_parts_is_in_path_order(spark, scratch):
    src = os.path.join(scratch, "in")
    files = {f"d{i % 3}/f{i:03d}.bin": bytes([i % 256]) * (i + 1) for i in range(40)}
    _make(src, files)
    out = os.path.join(scratch, "packed")
    FS.pack_files(spark, src, out, parts=4)
    parts = sorted(n for n in os.listdir(out) if n.startswith("part-"))
    assert len(parts) == 4
    ranges = [[r.path for r in FS.read_packed(spark, os.path.join(out, p)).collect()] for p in parts]
    assert all(paths == sorted(paths) for paths in ranges)
    assert [p for paths in ranges for p in paths] == sorted(files)
    assert {r.path: bytes(r.content) for r in FS.read_packed(spark, out).collect()} == files


def test_flow_totals_job_counts_lines(spark, scratch):
    src = os.path.join(scratch, "flow")
    _make(src, {"f.log": b"1\t13600000001\tx\ty\t1\t2\t200\n2\t13600000001\tx\ty\t3\t4\t200\nbad\n\n"})
    out = os.path.join(scratch, "totals")
    counts = traffic.run_flow_totals_job(spark, src, out)
    assert counts == {"accepted": 2, "rejected": 2}
    assert _read_text_folder(out) == ["13600000001\t4\t6\t10"]


def test_command_line_jobs_and_exit_status(spark, scratch):
    from linemill.plans import cli

    src = os.path.join(scratch, "docs")
    _make(src, {"a.txt": b"b a b\n"})
    out = os.path.join(scratch, "wc")
    assert cli.main(["word-count", src, out]) == 0
    assert sorted(_read_text_folder(out)) == ["a\t1", "b\t2"]
    assert cli.main(["word-count", src, out]) == 1
    orders_dir, catalog_dir = os.path.join(scratch, "orders"), os.path.join(scratch, "catalog")
    _make(orders_dir, {"order-1.txt": b"o1\t01\t1\no2\t09\t2\n"})
    _make(catalog_dir, {"pd.txt": b"01\tkettle\n"})
    assert cli.main(["order-lookup-join", orders_dir, catalog_dir, os.path.join(scratch, "strict"), "--strict"]) == 1
    assert not os.path.exists(os.path.join(scratch, "strict"))
    assert cli.main(["order-lookup-join", orders_dir, catalog_dir, os.path.join(scratch, "joined")]) == 0
    assert _read_text_folder(os.path.join(scratch, "joined")) == ["o1\tkettle\t1", "o2\t\t2"]


def test_video_clean_job_counts_in_one_pass(spark, scratch):
    src = os.path.join(scratch, "videos")
    _make(src, {"v.txt": "v1\tu 1\t2\tArts & Crafts\t4\t5\t6\t7\t8\tr1\tr2\nv2\tu\n".encode()})
    out = os.path.join(scratch, "clean")
    counts = logs.run_video_clean_job(spark, src, out)
    assert counts == {("etl", "success"): 1, ("etl", "fail"): 1}
    assert _read_text_folder(out) == ["v1\tu 1\t2\tArts&Crafts\t4\t5\t6\t7\t8\tr1&r2"]


def test_flow_typed_job_sets_aside_or_fails(spark, scratch):
    src = os.path.join(scratch, "flow")
    _make(src, {"f.log": b"1772323200000\t13600000001\tx\ty\t1\t2\t200\nbad line\n"})
    out = os.path.join(scratch, "typed")
    assert traffic.run_flow_typed_job(spark, src, out) == 1
    rows = spark.read.parquet(out).collect()
    assert [(r.phone, r.up, r.down, r.total) for r in rows] == [("13600000001", 1, 2, 3)]
    with pytest.raises(Exception, match="unusable traffic line"):
        traffic.run_flow_typed_job(spark, src, os.path.join(scratch, "strict"), strict=True)


def test_parse_positional_policies(spark):
    from linemill.sources.text import parse_positional

    lines = spark.createDataFrame([("a\t1\t2.5",), ("b\tx\t1",), ("c\t3",), ("d\t 4\t0",), ("e\t5\t6\textra\t",)], "line string")
    spec = {"key": (0, "string"), "n": (1, "int"), "v": (-1, "double")}
    dropped = sorted(tuple(r) for r in parse_positional(lines, spec).select("key", "n", "v").collect())
    assert dropped == [("a", 1, 2.5), ("c", 3, 3.0)]
    kept = parse_positional(lines, spec, on_error="null").count()
    assert kept == 5
    with pytest.raises(Exception, match="unparseable line"):
        parse_positional(lines, spec, on_error="fail").collect()


def test_a_carriage_return_stays_inside_its_line(spark, scratch):
    _make(f"{scratch}/in", {"a.txt": b"a\rb\nc\r\n"})
    FS.compress_dataset(spark, f"{scratch}/in", f"{scratch}/packed", "gzip")
    FS.decompress_dataset(spark, f"{scratch}/packed", f"{scratch}/plain")
    for folder in ("in", "packed", "plain"):
        assert sorted(r.line for r in scan_lines(spark, f"{scratch}/{folder}").collect()) == ["a\rb", "c\r"]
