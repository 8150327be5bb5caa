"""How band keys of lines are combined before they are shuffled."""

import numpy as np
import pyarrow as pa

from bandwatch.llm import near_lines


def test_a_key_of_many_lines_leaves_a_task_once(monkeypatch):
    monkeypatch.setattr(near_lines, "BLOCK_LINES", 100)
    # made-up lines that differ in their last letters only
    start = "the same long beginning of a line that very many documents share, word for word " * 4
    texts = [f"{start}{i:03d}" for i in range(300)]
    batches = [pa.RecordBatch.from_pydict({"text": texts[i:i + 150]}) for i in (0, 150)]
    blocks = list(near_lines._band_blocks(iter(batches)))
    rows = [row for block in blocks for row in block.to_pylist()]
    keys = np.concatenate([np.frombuffer(r["one"], np.uint64) for r in rows if not r["linked"]])
    flushes = sum(not block.column("linked")[0].as_py() for block in blocks)
    assert np.unique(keys, return_counts=True)[1].max() <= flushes < 10

    # all of them are still connected
    rows.sort(key=lambda row: row["bucket"])
    parent = {}

    def root(line):
        while parent.setdefault(line, line) != line:
            line = parent[line]
        return line

    for links in near_lines._block_links(iter([pa.RecordBatch.from_pylist(rows, schema=blocks[0].schema)])):
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True):
            parent[root(a)] = root(b)
    assert len(parent) == 300
    assert len({root(line) for line in parent}) == 1
