"""Job-log, session, time-series, Avro, file-transfer and corpus jobs for Apache Spark."""

__version__ = "0.1.0"
