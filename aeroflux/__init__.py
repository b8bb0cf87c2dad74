"""aeroflux: enrichment of moving-object telemetry on Spark.

Position reports gain, per plane and second, velocity statistics; per report,
the nearest reports of other planes in that second; and an address looked up
from the coordinates.  Every operator is a DataFrame function that runs in
batch and inside Structured Streaming.
"""

__version__ = "0.1.0"
