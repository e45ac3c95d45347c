"""DataFrame operators of the chart and live-feed analytics."""
