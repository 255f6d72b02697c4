"""diamondmart: a Spark-native league analytics mart.

Turns raw baseball game feeds (regular season, postseason, schedules) into
cleaned staging views, team and calendar dimensions, month-partitioned game
facts with incremental upserts, season standings, trend and comparison
dashboards, report queries, data-quality assertions and dated snapshots.

Every job is a plain DataFrame transformation that Spark plans and runs; the
package never pulls a table through the driver.
"""

__version__ = "0.1.0"
