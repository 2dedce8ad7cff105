"""Log files read while they grow: made-up lines, written in pieces of any length."""

from __future__ import annotations

import random

import pytest

from logflow.plans.words import growing_log_relay
from logflow.sources import growing_logs


def relayed(spark, folder, run):
    rows = growing_log_relay(spark, str(folder), run=run).collect()
    found = {}
    for row in sorted(rows, key=lambda row: (row.path, row.line_no)):
        found.setdefault(row.path, []).append(bytes(row.value))
        assert row.line_no == len(found[row.path]) and (row.topic, row.key) == ("live", None)
    return found


def test_each_finished_line_is_relayed_once(spark, tmp_path, scratch):
    rng = random.Random(1)
    (tmp_path / "sub").mkdir()
    written = {name: b"".join(b"%d " % i * rng.randint(0, 9) + rng.choice([b"\n", b"\r\n", b"\n\n"])
                              for i in range(90)) for name in ("a.log", "sub/b.log")}
    for step in range(4):
        for name, content in written.items():
            end = len(content) if step == 3 else len(content) * (step + 1) // 5
            with open(tmp_path / name, "ab") as out:
                out.write(content[out.tell():end])
        found = relayed(spark, tmp_path, f"{scratch}/run")
        for name in written:
            content = (tmp_path / name).read_bytes()
            assert found.get(name, []) == content.split(b"\n")[:-1]


@pytest.mark.parametrize("size", [1, 3, 7, 1000])
def test_ranges_cut_no_line(tmp_path, monkeypatch, size):
    monkeypatch.setattr(growing_logs, "RANGE_BYTES", size)
    monkeypatch.setattr(growing_logs, "_BLOCK_BYTES", 2)
    (tmp_path / "a").write_bytes(b"one\n\ntwo three\nfour\nunfinished")
    reader = growing_logs._Reader(str(tmp_path))
    assert reader.latestOffset() == {"a": 20}
    for start in (0, 4, 5, 15, 20):
        lines = [row[3] for part in reader.partitions({"a": start}, {"a": 20})
                 for row in reader.read(part)]
        assert lines == b"one\n\ntwo three\nfour\n"[start:].split(b"\n")[:-1]
    with pytest.raises(ValueError, match="shorter"):
        reader.partitions({"a": 21}, {"a": 20})


def test_short_files_share_a_task_and_long_ones_are_divided(tmp_path, monkeypatch):
    monkeypatch.setattr(growing_logs, "RANGE_BYTES", 1000)
    monkeypatch.setattr(growing_logs, "OPEN_BYTES", 10)
    written = {f"{i}.log": b"line %d\n\nlast\n" % i for i in range(200)} | {"long.log": b"a line\n" * 700}
    for name, content in written.items():
        (tmp_path / name).write_bytes(content)
    reader = growing_logs._Reader(str(tmp_path))
    parts = reader.partitions({}, reader.latestOffset())
    assert 5 <= len(parts) <= 15
    found = {}
    for part in parts:
        for path, start, number, line in reader.read(part):
            found.setdefault(path, []).append((start, number, line))
    assert {path: b"".join(line + b"\n" for _, _, line in sorted(lines))
            for path, lines in found.items()} == written


def test_a_reader_sees_files_grow(tmp_path):
    reader = growing_logs._Reader(str(tmp_path))
    for content, end in [(b"one\ntw", 4), (b"one\ntwo", 4), (b"one\ntwo\n", 8), (b"one\ntwo\n", 8)]:
        (tmp_path / "a.log").write_bytes(content)
        assert reader.latestOffset() == {"a.log": end}
