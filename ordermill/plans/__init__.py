"""The shop's batch job: four feeds, the line table, the quality gate and seven summaries."""
