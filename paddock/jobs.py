"""Jobs over a folder of landing tables: each takes a session and the folder path.

The folder holds one ``<table>.parquet`` per landing table (see ``sources.tables``).
Every function reads the tables it needs and returns the job's DataFrame; nothing is
collected.  The transforms themselves live in ``paddock.plans`` and take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import approximate, careers, form, laps, models, quality, rankings, reconciliation, seasons, titles
from paddock.sources.files import parquet_overwrite, parquet_scan
from paddock.sources.tables import read_tables
from paddock.sources.workspace import scratch_folder


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-career totals per driver id."""
    return careers.driver_career_summary(*read_tables(spark, root, "results", "races"))


def constructor_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history totals per team id."""
    return careers.constructor_career_summary(*read_tables(spark, root, "results", "races"))


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive winning entries per driver."""
    return careers.win_streaks(*read_tables(spark, root, "results", "races"))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Season head-to-head record of teammates."""
    return careers.teammate_head_to_head(*read_tables(spark, root, "results", "races"))


def grid_to_finish_gain(spark: SparkSession, root: str) -> DataFrame:
    """Places gained from grid to classified finish."""
    return careers.grid_to_finish_gain(*read_tables(spark, root, "results"))


def circuit_history(spark: SparkSession, root: str) -> DataFrame:
    """Races hosted, seasons and distinct winners per circuit."""
    return careers.circuit_history(*read_tables(spark, root, "circuits", "races", "results"))


def youngest_winners(spark: SparkSession, root: str) -> DataFrame:
    """The ten youngest race winners at their first win."""
    return careers.youngest_winners(*read_tables(spark, root, "results", "races", "drivers"))


def winning_margins(spark: SparkSession, root: str) -> DataFrame:
    """Gap between winner and runner-up in every timed race."""
    return careers.winning_margins(*read_tables(spark, root, "results", "races"))


def qualifying_best_times(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying times in milliseconds and each car's best."""
    return careers.qualifying_best_times(*read_tables(spark, root, "qualifying"))


def qualifying_vs_result(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying place against grid and finishing order."""
    return careers.qualifying_vs_result(*read_tables(spark, root, "qualifying", "results"))


def race_and_sprint_entries(spark: SparkSession, root: str) -> DataFrame:
    """Grand-prix and sprint entries in one table."""
    return careers.race_and_sprint_entries(*read_tables(spark, root, "results", "sprint_results"))


def driver_championship_table(spark: SparkSession, root: str) -> DataFrame:
    """Ranked season table per driver id."""
    return seasons.driver_championship_table(*read_tables(spark, root, "results", "races"))


def constructor_championship_table(spark: SparkSession, root: str) -> DataFrame:
    """Ranked season table per team id."""
    return seasons.constructor_championship_table(*read_tables(spark, root, "results", "races"))


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    """Champion driver of each season with name and main team."""
    return seasons.season_champions(*read_tables(spark, root, "results", "races", "drivers"))


def driver_points_with_sprints(spark: SparkSession, root: str) -> DataFrame:
    """Season points per driver including sprints."""
    return seasons.driver_points_with_sprints(*read_tables(spark, root, "results", "sprint_results", "races"))


def rescored_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season points recomputed under one scoring scale."""
    return seasons.rescored_standings(*read_tables(spark, root, "results", "races"))


def points_progression(spark: SparkSession, root: str) -> DataFrame:
    """Running season points per driver, race by race."""
    return seasons.points_progression(*read_tables(spark, root, "results", "races"))


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar size, races run, dates and circuits per season."""
    return seasons.season_calendar(*read_tables(spark, root, "races", "results"))


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    """The winner of every race run."""
    return seasons.race_winners(*read_tables(spark, root, "results", "races"))


def podium_counts(spark: SparkSession, root: str) -> DataFrame:
    """Podium finishes per driver and season."""
    return seasons.podium_counts(*read_tables(spark, root, "results", "races"))


def pole_positions(spark: SparkSession, root: str) -> DataFrame:
    """Pole positions per driver and season."""
    return seasons.pole_positions(*read_tables(spark, root, "qualifying", "races"))


def standings_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Season points at season, team and driver level."""
    return seasons.standings_rollup(*read_tables(spark, root, "results", "races"))


def nationality_points(spark: SparkSession, root: str) -> DataFrame:
    """Season points per normalised driver nationality."""
    return seasons.nationality_points(*read_tables(spark, root, "results", "races", "drivers"))


def season_points_share(spark: SparkSession, root: str) -> DataFrame:
    """Each team's share of a season's points."""
    return seasons.season_points_share(*read_tables(spark, root, "results", "races"))


def result_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Results per season and finishing status."""
    return seasons.result_status_counts(*read_tables(spark, root, "results", "races", "statuses"))


def pole_to_win_conversion(spark: SparkSession, root: str) -> DataFrame:
    """How often the pole sitter won, per season."""
    return seasons.pole_to_win_conversion(*read_tables(spark, root, "results", "races"))


def dnf_rate_by_constructor(spark: SparkSession, root: str) -> DataFrame:
    """Share of a team's season entries not classified."""
    return seasons.dnf_rate_by_constructor(*read_tables(spark, root, "results", "races"))


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Fastest lap of every race and who drove it."""
    return laps.fastest_lap_per_race(*read_tables(spark, root, "lap_times", "races"))


def lap_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lap count, best, mean and spread per car and race."""
    return laps.lap_time_stats(*read_tables(spark, root, "lap_times"))


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Laps led per car and race."""
    return laps.laps_led(*read_tables(spark, root, "lap_times"))


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places gained and lost lap to lap per car and race."""
    return laps.position_changes(*read_tables(spark, root, "lap_times"))


def lap_time_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Laps far slower than their race's median lap."""
    return laps.lap_time_outliers(*read_tables(spark, root, "lap_times"))


def top_laps_per_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Ten fastest laps ever at each circuit."""
    return laps.top_laps_per_circuit(*read_tables(spark, root, "lap_times", "races"))


def stint_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Stints between pit stops per car and race."""
    return laps.stint_lengths(*read_tables(spark, root, "lap_times", "pit_stops"))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops, total and fastest stop time per car and race."""
    return laps.pit_stop_summary(*read_tables(spark, root, "pit_stops"))


def pit_loss_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Race time that a pit stop costs at each circuit."""
    return laps.pit_loss_by_circuit(*read_tables(spark, root, "lap_times", "pit_stops", "races"))


def fastest_pit_stop_per_race(spark: SparkSession, root: str) -> DataFrame:
    """The quickest pit stop of every race."""
    return laps.fastest_pit_stop_per_race(*read_tables(spark, root, "pit_stops"))


def lap_chart(spark: SparkSession, root: str) -> DataFrame:
    """Running position lap by lap per car, as one list."""
    return laps.lap_chart(*read_tables(spark, root, "lap_times"))


def gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed time and gap to the leader after every lap."""
    return laps.gap_to_leader(*read_tables(spark, root, "lap_times"))


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, root, *names)))


def landing_type_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landing cells that the declared schemas silently turn into NULL, per column."""
    return quality.landing_type_audit(
        _tables(spark, root, sorted({t for t, _, _ in quality.TYPED_CELLS})))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows pointing at a missing parent, for every reference between landing tables."""
    names = sorted({t for ref in quality.REFERENCES for t in (ref[0], ref[2])})
    return quality.referential_integrity_report(_tables(spark, root, names))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and conflicting repeated keys in every landing table."""
    return quality.duplicate_key_report(_tables(spark, root, [t for t, _ in quality.NATURAL_KEYS]))


def quarantine_results(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    """Write clean and quarantined results; return the quarantined rows as written.

    ``destination`` receives ``clean`` and ``quarantine`` folders; by default a fresh
    folder under the session's shared checkpoint folder.
    """
    clean, quarantined = quality.quarantine_results(
        *read_tables(spark, root, "results", "races", "drivers", "constructors"))
    out = destination or scratch_folder(spark, "quarantine")
    parquet_overwrite(clean, f"{out}/clean")
    parquet_overwrite(quarantined, f"{out}/quarantine")
    return parquet_scan(spark, f"{out}/quarantine")


def drivers_clean_dimension(spark: SparkSession, root: str,
                            destination: str | None = None) -> DataFrame:
    """Write one clean row per driver id (merged from the dirty file); return it as written."""
    out = destination or scratch_folder(spark, "drivers_clean")
    parquet_overwrite(careers.drivers_clean_dimension(*read_tables(spark, root, "drivers")), out)
    return parquet_scan(spark, out)


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lap time per circuit."""
    return approximate.approx_lap_time_quantiles(*read_tables(spark, root, "lap_times", "races"))


def approx_distinct_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct drivers and teams per season."""
    return approximate.approx_distinct_drivers_per_season(*read_tables(spark, root, "results", "races"))


def approx_lap_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Drivers holding the largest shares of all lap rows."""
    return approximate.approx_lap_heavy_hitters(*read_tables(spark, root, "lap_times"))


def approx_pit_duration_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile pit-stop time per season."""
    return approximate.approx_pit_duration_median(*read_tables(spark, root, "pit_stops", "races"))


def driver_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of drivers on the graph of who finished ahead of whom."""
    return rankings.driver_pagerank(*read_tables(spark, root, "results"))


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of drivers linked by having shared a team in a race."""
    return rankings.teammate_components(*read_tables(spark, root, "results"))


def driver_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Elo rating of every driver, updated race by race."""
    return rankings.driver_elo_ratings(*read_tables(spark, root, "results", "races"))


def constructor_bradley_terry(spark: SparkSession, root: str) -> DataFrame:
    """Bradley-Terry strength of every team from head-to-head finishing order."""
    return rankings.constructor_bradley_terry(*read_tables(spark, root, "results"))


def finish_position_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted finishing order of results of races from 2015 on."""
    return models.finish_position_model(*read_tables(spark, root, "results", "races", "qualifying"))


def dnf_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a result of a race from 2015 on is not classified."""
    return models.dnf_classifier(*read_tables(spark, root, "results", "races", "constructors"))


def lap_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted lap time of laps of races from 2020 on."""
    return models.lap_time_model(*read_tables(spark, root, "lap_times", "races", "results", "pit_stops"))


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Each entrant's chance of winning, for races from 2015 on with one winner."""
    return models.win_probability_model(*read_tables(spark, root, "results", "races", "qualifying"))


def driver_style_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Drivers grouped by career profile: pace, consistency, reliability, overtaking."""
    return models.driver_style_clusters(*read_tables(spark, root, "results", "lap_times", "races"))


def sprint_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season sprint-race points, wins and retirements per driver id."""
    return seasons.sprint_standings(*read_tables(spark, root, "sprint_results", "races"))


def prerace_form(spark: SparkSession, root: str) -> DataFrame:
    """The record of each driver and team before every race."""
    return form.prerace_form(*read_tables(spark, root, "results", "races"))


def title_deciders(spark: SparkSession, root: str) -> DataFrame:
    """The race that settled each season's drivers' title."""
    return titles.title_deciders(*read_tables(spark, root, "results", "races"))


def driver_car_split(spark: SparkSession, root: str) -> DataFrame:
    """Skill of every driver apart from the strength of the cars."""
    return rankings.driver_car_split(*read_tables(spark, root, "results", "races"))


def constructor_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Elo rating of every team, updated season by season."""
    return rankings.constructor_elo_ratings(*read_tables(spark, root, "results", "races"))


def lap_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every lap record of each circuit, and the race that broke it."""
    return laps.lap_record_history(*read_tables(spark, root, "lap_times", "races"))


def overtakes(spark: SparkSession, root: str) -> DataFrame:
    """Who passed whom on track in each race, pit stops left out."""
    return laps.overtakes(*read_tables(spark, root, "lap_times", "pit_stops"))


def standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Why each driver's published season points differ from those really scored."""
    return reconciliation.standings_reconciliation(
        *read_tables(spark, root, "results", "sprint_results", "races", "circuits", "drivers", "constructors"))
