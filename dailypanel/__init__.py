"""dailypanel: Spark jobs for cumulative daily case reports.

The package cleans and deduplicates archived report snapshots, derives
daily changes, rates and growth, joins area dimensions, and produces
dashboard aggregates and statistics, in batch or as new files arrive.
Every job is a function from DataFrames (or a folder of tables) to a
DataFrame, so Catalyst plans the whole chain.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "sinks", "streaming"]
