"""Models trained on trip data: tariffs, durations, tips, demand, zone profiles and anomalies."""
