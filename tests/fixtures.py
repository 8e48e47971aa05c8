"""Small hand-made feeds (made up for the tests) that pin the boundaries of each analysis."""

from pyspark.sql import functions as F

from pingworks.schema import PING_COLUMNS
from pingworks.sources.rawlines import parse_lines

CONGESTION = """\
2013-01-07 07:00:00,40,00400001,1,-6.25,53.35,0,1,100,0
2013-01-07 07:30:00,40,00400001,0,-6.25,53.35,0,1,100,0
2013-01-11 07:59:59,40,,0,-6.25,53.35,0,2,-1,0
2013-01-07 08:00:00,40,00400001,1,-6.25,53.35,0,1,100,1
2013-01-07 08:10:00,40,00400001,0,-6.2886331,53.3343619,0,1,100,0
2013-01-07 08:20:00,40,00400001,0,-6.2043634,53.3702027,0,1,100,0
2013-01-07 08:25:00,40,00400001,1,-6.25,53.35,0,1,100,0
2013-01-07 08:30:00,40,00400001,1,-6.25,53.38,0,1,100,0
2013-01-05 09:00:00,40,00400001,1,-6.25,53.35,0,1,100,0
2013-01-06 09:00:00,40,00400001,1,-6.25,53.35,0,1,100,0
2013-01-07 10:00:00,40,00400001,1,-6.25,53.35,0,1,100,0
"""

ARRIVALS = """\
2013-01-02 08:00:00,40,00400001,0,-6.25,53.35,0,33145,100,1
2013-01-02 08:00:20,40,00400001,0,-6.25,53.35,90,33145,100,1
2013-01-02 08:02:00,40,00400001,0,-6.25,53.35,90,33145,150,0
2013-01-02 08:03:00,40,00400001,0,-6.25,53.35,95,33145,100,1
2013-01-02 08:05:00,40,00400001,0,-6.25,53.35,60,33145,200,1
2013-01-02 08:10:00,40,00400001,0,-6.25,53.35,-61,33145,100,1
2013-01-02 08:20:00,41,00410001,0,-6.25,53.35,-59,33145,300,1
2013-01-02 08:30:00,40,00400001,0,-6.25,53.35,10,33145,100,1
2013-01-02 08:00:10,40,00400001,0,-6.25,53.35,0,33146,999,1
2013-01-03 00:00:00,40,00400001,0,-6.25,53.35,0,33145,999,1
"""

BUSIEST = """\
2013-01-07 06:30:00,40,,0,-6.25,53.35,0,10,100,1
2013-01-07 06:40:00,40,,0,-6.25,53.35,0,9,100,1
2013-01-07 06:45:00,40,,0,-6.25,53.35,0,3,200,1
2013-01-07 07:00:00,40,,0,-6.25,53.35,0,4,200,1
2013-01-07 06:50:00,40,,0,-6.25,53.35,0,5,300,1
2013-01-07 06:50:20,40,,0,-6.25,53.35,0,5,300,1
2013-01-07 06:50:40,40,,0,-6.25,53.35,0,5,300,1
2013-01-07 06:29:59,40,,0,-6.25,53.35,0,6,100,1
2013-01-07 07:00:01,40,,0,-6.25,53.35,0,7,100,1
2013-01-07 06:55:00,40,,0,-6.25,53.35,0,8,100,0
"""

DISTANCE = """\
2013-01-07 08:00:00,40,,0,-6.25,53.30,0,1,-1,0
2013-01-07 08:01:00,40,,0,-6.25,53.31,0,1,-1,0
2013-01-07 08:02:00,40,,0,-6.25,53.41,0,1,-1,0
2013-01-07 08:03:00,40,,0,-6.25,53.42,0,1,-1,0
2013-01-07 08:00:00,40,,0,-6.25,53.30,0,2,-1,0
2013-01-07 08:02:00,40,,0,-6.25,53.32,0,2,-1,0
2013-01-07 08:01:00,40,,0,-6.25,53.31,0,2,-1,0
2013-01-07 08:00:00,40,,0,-6.25,53.30,0,3,-1,0
2013-01-07 08:01:00,40,,0,-6.25,53.30,0,3,-1,0
2013-01-07 23:59:30,40,,0,-6.25,53.30,0,4,-1,0
2013-01-08 00:00:30,40,,0,-6.25,53.31,0,4,-1,0
2013-01-07 08:00:00,40,,0,-6.25,53.30,0,5,-1,0
2013-01-07 08:02:00,40,,0,-6.25,53.315,0,5,-1,0
"""

# Lines 3 to 6 are deliberately malformed: nine fields, eleven fields, a word as delay, an impossible date.
MALFORMED = """\
2013-01-07 08:00:00,40,00400001,0,-6.25,53.30,0,1,100,1
  2013-01-07 08:00:20,40,,0,-6.25,53.30,0,1,100,1
2013-01-07 08:00:40,40,,0,-6.25,53.30,0,1,100
2013-01-07 08:01:00,40,,0,-6.25,53.30,0,1,100,1,7
2013-01-07 08:01:20,40,,0,-6.25,53.30,late,1,100,1
2013-13-45 08:01:40,40,,0,-6.25,53.30,0,1,100,1
"""


def lines_frame(spark, text, file_name="fixture.csv"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def pings_frame(spark, text, partitions=None):
    """Typed pings from feed lines; ``received_at`` equals ``ts``."""
    parsed = parse_lines(lines_frame(spark, text)).where(F.col("is_valid"))
    out = parsed.withColumn("received_at", F.col("ts")).select(*PING_COLUMNS)
    return out.repartition(partitions) if partitions else out
