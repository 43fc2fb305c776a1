"""dockflow: bike-share station availability and weather analytics on Spark.

The library turns raw station-status polls, station-list fetches and weather
forecast polls into flat tables, an hourly station aggregate, an availability
model with a 24-hour forecast, dashboard panel tables and search-ready
document exports.  Every transform is a DataFrame-to-DataFrame function; I/O
happens at the edges (``dockflow.sources``) and composed jobs live in
``dockflow.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
