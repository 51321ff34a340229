"""Return risk, churn, segmentation, demand and abuse models trained on published orders."""
