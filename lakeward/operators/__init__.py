"""DataFrame-to-DataFrame building blocks: rules, event-log reports, latest-by-key and merges,
schema conform/rescue/evolve, column profiles, synthetic data and seeded samples."""
