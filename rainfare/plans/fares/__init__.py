"""Jobs that fit, tune, explain and apply linear models of trip fares."""
