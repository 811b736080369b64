"""Training, evaluation, persistence and tracking of the trip-duration models."""
