"""DataFrame-to-DataFrame operators for rides, travel time, telemetry, trades, mail, graphs and text."""
