"""Query plans: silver builds, marts, findings, first-look and quality reports."""
