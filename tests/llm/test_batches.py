from pathlib import Path

import pyarrow as pa

from cachewise.llm.batches import memory_returned, text_slices


def _resident_mb() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 >> 20


def test_a_finished_task_hands_its_memory_back():
    @memory_returned
    def run(batches):
        for batch in text_slices(batches, "text", 1 << 20):
            held = [pa.concat_arrays([batch.column("text")] * 2) for _ in range(3_000)]
            assert sum(x.nbytes for x in held) > 500 << 20
            yield batch

    batch = pa.record_batch({"text": ["a" * 100_000]})
    before = _resident_mb()
    assert list(run(iter([batch]))) == [batch]
    assert _resident_mb() - before < 100
