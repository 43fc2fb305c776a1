"""DataFrame-to-DataFrame operators.

``flatten`` (feeds to rows), ``stations`` (the station list and its
changes), ``hourly`` (the station-hour aggregate), ``serving`` (serving
types, filters, map tiles), ``buckets`` (date histograms), ``ranking``
(means, medians, top-N and "Other"), ``model`` (index, fit, scoring,
forecast) and ``quality`` (feed health).
"""
