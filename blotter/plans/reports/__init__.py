"""Reports that supplement the marts. Each takes the output of `staging.build_incidents`."""
