"""Machine learning jobs: imputing missing values and classifying patents by technical field."""
