"""Auction-listing analytics on Spark.

Snapshot files of scraped auction listings are compacted into daily files,
parsed into typed listing sightings and summarised into daily reports, category
trees and multi-day series. Every step is a DataFrame transformation built from
Spark's own functions, so Catalyst plans and distributes the work.

Subpackages:

* ``functions``  column expressions shared by the operators (text, dates, categories)
* ``sources``    readers for the snapshot tree, daily files and JSON Lines reports; writers
* ``operators``  ``DataFrame -> DataFrame`` transformations
* ``streaming``  incremental ingest and continuously maintained results
* ``plans``      end-to-end jobs and named queries over a folder of tables
"""

__version__ = "0.1.0"
