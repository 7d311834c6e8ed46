"""DataFrame -> DataFrame operators over article, funnel and digest tables."""
