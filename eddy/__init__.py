"""eddy: Spark jobs for raw event and text line feeds.

Parsing and validation of untrusted lines and JSON, running aggregates per
key, tumbling/sliding/session/count windows, windowed joins and unions, and
stateful threshold alerts, as batch plans (``eddy.plans``) and checkpointed
streams (``eddy.streaming``).
"""

__version__ = "0.1.0"
