"""The two scheduled jobs: loading the store from CSV, and building the dashboard data from it."""
