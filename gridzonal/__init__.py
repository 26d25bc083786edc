"""gridzonal: weekly and quarterly statistics of gridded weather data per administrative area.

Every job is a chain of lazy ``DataFrame -> DataFrame`` operators:

    archive scan -> selection filters -> one row per point and time
      -> point-in-polygon tagging -> weekly (or quarterly) aggregation -> report sink

Subpackages
-----------
functions   column expressions (name normalisation, clean values, calendar parts, month specs, file names)
sources     readers and writers (archive tables, delimited extracts, boundary features, packed grid files)
operators   table operators (selection, de-duplication, geometry, spatial lookup, tagging, aggregation)
plans       complete batch jobs that read tables from a folder and return or write their result
streaming   Structured Streaming forms of the archive merge and the weekly statistics
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
