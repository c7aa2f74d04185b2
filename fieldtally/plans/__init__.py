"""Query plans: event-table preparation, contests, regional standings, reports and audits."""
