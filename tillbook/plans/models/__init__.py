"""Machine learning models.

Each query fits a model, saves it, scores with the reloaded copy and reports a quality metric if a threshold is
defined. Predictive models are trained on historical data only and evaluated on a later holdout period. Their
modules can also apply a saved model to the shop's current data.
"""
