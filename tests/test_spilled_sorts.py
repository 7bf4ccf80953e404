"""Global alerts when sorts spill, as they do on large inputs.

Spilled runs are merged in another order than rows came in, so rows that tie
(redelivered copies) change places.  The setting that forces spills is fixed
when a session starts, so the jobs run in a process of their own.
"""

import json
import os
import subprocess
import sys

import pandas as pd

from test_alerts_running import _expected_alerts, _same

RUN = """
import json, sys
from pyspark.sql import SparkSession
from eddy.plans import speeds
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
         .config("spark.shuffle.spill.numElementsForceSpillThreshold", "4000").config("spark.driver.memory", "3g").getOrCreate())
for name in ("speed_alerts", "speed_alerts_integer_average", "speed_alerts_reduced"):
    rows = getattr(speeds, name)(spark, sys.argv[1]).select("reading_id", "exceeded", "prior_count", "prior_avg")
    rows.toPandas().to_json(f"{sys.argv[2]}/{name}.json", orient="split", double_precision=15)
"""


def test_alerts_survive_spills(sf001, scratch):
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", RUN, sf001, scratch], env=env, check=True, capture_output=True, timeout=300)
    for name, mode in (("speed_alerts", "double"), ("speed_alerts_integer_average", "int"), ("speed_alerts_reduced", "double")):
        with open(os.path.join(scratch, f"{name}.json")) as f:
            rows = json.load(f)["data"]
        expected = _expected_alerts(sf001, False, mode)
        got = {}
        for reading_id, exceeded, count, _ in rows:
            got.setdefault(reading_id, []).append((exceeded, None if pd.isna(count) else int(count)))
        for reading_id, found in expected.items():
            assert sorted(got[reading_id], key=repr) == sorted(((e, c) for e, c, _ in found), key=repr)
        averages = {r[0]: r[3] for r in rows if r[1]}
        for reading_id, found in expected.items():
            if len(found) == 1 and found[0][0] and abs(found[0][2] or 0) < 1e9:
                assert _same(found[0][2], averages[reading_id])
