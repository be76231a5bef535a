"""Cox and logistic regression, fitted by distributed passes over the training rows."""
