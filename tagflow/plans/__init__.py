"""End-to-end batch jobs: collection, delivery, backfills, the monthly run and delivery maintenance."""
