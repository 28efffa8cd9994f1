"""Ready-made jobs: read a table folder, run one report or pipeline step."""
