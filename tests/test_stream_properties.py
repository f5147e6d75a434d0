"""Property: a stream equals its batch result however its files are split into runs."""

import tempfile
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedworks.plans import bids as B
from feedworks.streaming import bids as SB

from .support import bag

# Made-up bid files: each is a list of (hour, third field) error or good lines.
LINE = st.tuples(st.sampled_from(["01-01-01-2016", "02-01-01-2016", ""]),
                 st.sampled_from(["ERROR_A", "ERROR_B", "1.00", "ERRORX"]))
FILES = st.lists(st.lists(LINE, min_size=1, max_size=4), min_size=1, max_size=5)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(FILES, st.integers(min_value=1, max_value=4))
def test_error_counts_stream_equals_batch_for_any_split(spark, files, waves):
    root = Path(tempfile.mkdtemp(prefix="stream-split-"))
    landing, state = root / "landing", str(root / "state")
    landing.mkdir()
    texts = [[f"{i},{hour},{third}" for i, (hour, third) in enumerate(f)] for f in files]
    for w in range(waves):
        for n, lines in enumerate(texts):
            if n % waves == w:
                (landing / f"b{n:03d}.txt").write_text("".join(l + "\n" for l in lines))
        got = SB.run_error_counts(spark, str(landing), state)
    every = [l for lines in texts for l in lines]
    expected = B.bid_error_counts(B.parsed_bids(
        spark.createDataFrame([(l,) for l in every], "line string")))
    assert got.columns == expected.columns
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in expected.collect())
