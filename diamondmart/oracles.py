"""DuckDB statements of query results, keyed by query name, for cross-checking the Spark jobs.

Those of ``ORACLE_SQL`` read the feeds as views named after their tables.  Those of ``DATASET_SQL`` also read the datasets that
their queries build on: the game fact (``fct``), the season ``standings`` and the ``team_stats``.  The SQL
itself lives beside each query's code in the ``plans`` and ``sources`` modules.
"""

from __future__ import annotations

from diamondmart.plans import analysis, dimensions, quality, reports, staging
from diamondmart.sources import feeds

ORACLE_SQL: dict[str, str] = {
    "stg_games": staging.STG_GAMES_SQL,
    "stg_postseason": staging.STG_POSTSEASON_SQL,
    "stg_schedules": staging.STG_SCHEDULES_SQL,
    "stg_teams": staging.STG_TEAMS_SQL,
    "dim_teams": dimensions.DIM_TEAMS_SQL,
    "pairwise_game_records": analysis.PAIRWISE_GAME_RECORDS_SQL,
    "postseason_round_records": analysis.POSTSEASON_ROUND_RECORDS_SQL,
    "venue_season_attendance": analysis.VENUE_SEASON_ATTENDANCE_SQL,
    "schedule_status_summary": analysis.SCHEDULE_STATUS_SUMMARY_SQL,
    "dedup_latest_games": analysis.DEDUP_LATEST_GAMES_SQL,
    "duplicate_game_report": analysis.DUPLICATE_GAME_REPORT_SQL,
    "team_identity_conflicts": analysis.TEAM_IDENTITY_CONFLICTS_SQL,
    "current_vs_final_runs": analysis.CURRENT_VS_FINAL_RUNS_SQL,
    "schedule_vs_results": analysis.SCHEDULE_VS_RESULTS_SQL,
    "ignored_late_rows": analysis.IGNORED_LATE_ROWS_SQL,
    "replay_daily_loads": analysis.REPLAY_DAILY_LOADS_SQL,
    "rejected_source_rows": quality.REJECTED_SOURCE_ROWS_SQL,
    "source_schema_check": feeds.SOURCE_SCHEMA_CHECK_SQL,
    "load_raw_games": feeds.LOAD_RAW_GAMES_SQL,
    "load_raw_postseason": feeds.LOAD_RAW_POSTSEASON_SQL,
    "load_raw_schedules": feeds.LOAD_RAW_SCHEDULES_SQL,
}

DATASET_SQL: dict[str, str] = {
    "team_season_trends": analysis.TEAM_SEASON_TRENDS_SQL,
    "league_season_baseline": analysis.LEAGUE_SEASON_BASELINE_SQL,
    "team_home_away_splits": analysis.TEAM_HOME_AWAY_SPLITS_SQL,
    "team_monthly_records": analysis.TEAM_MONTHLY_RECORDS_SQL,
    "calendar_attendance_profile": analysis.CALENDAR_ATTENDANCE_PROFILE_SQL,
    "report_overview": reports.REPORT_OVERVIEW_SQL,
    "report_team_ranking": reports.REPORT_TEAM_RANKING_SQL,
    "report_head_to_head": reports.REPORT_HEAD_TO_HEAD_SQL,
}
