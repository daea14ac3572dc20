"""dataloom: a PySpark ETL and analytics library.

Plain functions from DataFrame to DataFrame, composed with ``DataFrame.transform``.
Operators build lazy plans; only sinks and explicit checks start jobs.

Subpackages
-----------
sources    file, line, JSON, columnar, catalog and JDBC readers, plus line framing
sinks      file, catalog-table and JDBC writers
operators  projections, cleansing, quality measures, joins, aggregates, windows,
           ordering, set operations and business rules
functions  scalar column expressions (text, dates, masking, nested data) and UDF helpers
streaming  Structured Streaming ingestion of landed event files
plans      end-to-end jobs over the retail, insurance, profile, sensor, media, CRM,
           quote, log and staff tables
"""

__version__ = "0.1.0"
