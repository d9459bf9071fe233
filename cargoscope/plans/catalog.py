"""Index of the standard jobs by name, for command-line runs and tests."""

from __future__ import annotations

from cargoscope.plans import (anomalies, changes, customers, events, forecasts, inventory, ledger,
                              listing, logistics, notifications, oplogs, sales, scenarios)

JOBS = {
    "carrier_scorecard": logistics.carrier_scorecard,
    "carrier_worst_cities": logistics.carrier_worst_cities,
    "carrier_report": logistics.carrier_report,
    "delivery_sla": logistics.delivery_sla,
    "quick_cancellations": logistics.quick_cancellations,
    "in_transit_summary": logistics.in_transit_summary,
    "shipment_timelines": logistics.shipment_timelines,
    "masked_tracking": logistics.masked_tracking,
    "current_locations": logistics.current_locations,
    "rollup_refresh": sales.rollup_refresh,
    "logistics_summary": sales.logistics_summary,
    "sales_rollup_range": sales.sales_rollup_range,
    "sales_summary": sales.sales_summary,
    "sales_trends_weekly": sales.sales_trends_weekly,
    "order_stats": sales.order_stats,
    "sales_by_product": sales.sales_by_product,
    "sales_by_category_month": sales.sales_by_category_month,
    "metric_values": sales.metric_values,
    "compare_periods": sales.compare_periods,
    "customer_summary": customers.customer_summary,
    "customer_churn": customers.customer_churn,
    "customer_top_categories": customers.customer_top_categories,
    "customer_cohorts": customers.customer_cohorts,
    "inactive_customers": customers.inactive_customers,
    "customer_profiles": customers.customer_profiles,
    "inventory_snapshot": inventory.inventory_snapshot,
    "inventory_summary": inventory.inventory_summary,
    "low_stock": inventory.low_stock,
    "inventory_report": inventory.inventory_report,
    "reorder_candidates": inventory.reorder_candidates,
    "reorder_plan": inventory.reorder_plan,
    "rebalance_transfers": inventory.rebalance_transfers,
    "stockout_risk": inventory.stockout_risk,
    "complete_stock_grid": inventory.complete_stock_grid,
    "revenue_outliers": anomalies.revenue_outliers,
    "zero_order_days": anomalies.zero_order_days,
    "aov_drops": anomalies.aov_drops,
    "logistics_breaches": anomalies.logistics_breaches,
    "low_stock_breaches": anomalies.low_stock_breaches,
    "detect_anomalies": anomalies.detect_anomalies,
    "product_revenue_outliers": anomalies.product_revenue_outliers,
    "daily_series": forecasts.daily_series,
    "forecast_linear": forecasts.forecast_linear,
    "forecast_rolling": forecasts.forecast_rolling,
    "forecast_holt": forecasts.forecast_holt,
    "forecast_backtest": forecasts.forecast_backtest,
    "product_demand_forecast": forecasts.product_demand_forecast,
    "carrier_drop_impact": scenarios.carrier_drop_impact,
    "price_change_impact": scenarios.price_change_impact,
    "promo_impact": scenarios.promo_impact,
    "list_orders": listing.list_orders,
    "search_orders": listing.search_orders,
    "order_details": listing.order_details,
    "list_products": listing.list_products,
    "list_stock": listing.list_stock,
    "list_movements": listing.list_movements,
    "list_shipments": listing.list_shipments,
    "audit_search": listing.audit_search,
    "entity_traces": listing.entity_traces,
    "movement_reference_lookup": listing.movement_reference_lookup,
    "reconcile_order_totals": changes.reconcile_order_totals,
    "bulk_order_status": changes.bulk_order_status,
    "order_intake": changes.order_intake,
    "reassign_carrier": changes.reassign_carrier,
    "backfill_shipments": changes.backfill_shipments,
    "apply_delivery_attempts": changes.apply_delivery_attempts,
    "data_quality_report": changes.data_quality_report,
    "event_decode": events.event_decode,
    "metric_change_feed": events.metric_change_feed,
    "event_notifications": events.event_notifications,
    "role_feed": events.role_feed,
    "auto_shipments": events.auto_shipments,
    "live_sales_daily": events.live_sales_daily,
    "live_logistics_daily": events.live_logistics_daily,
    "live_stock_levels": events.live_stock_levels,
    "replay_order_commands": events.replay_order_commands,
    "replay_stock_ledger": ledger.replay_stock_ledger,
    "low_stock_alerts": ledger.low_stock_alerts,
    "low_stock_time": ledger.low_stock_time,
    "quota_breaches": oplogs.quota_breaches,
    "repeated_calls": oplogs.repeated_calls,
    "list_notifications": notifications.list_notifications,
    "unread_counts": notifications.unread_counts,
    "route_notifications": notifications.route_notifications,
    "replay_shipment_commands": logistics.replay_shipment_commands,
    "shipment_status_drift": logistics.shipment_status_drift,
    "report_export": sales.report_export,
    "carrier_lane_quotes": logistics.carrier_lane_quotes,
    "lane_costs": logistics.lane_costs,
    "stage_dwell_times": logistics.stage_dwell_times,
    "discount_by_product": sales.discount_by_product,
    "apply_dimension_changes": changes.apply_dimension_changes,
    "volume_forecast": forecasts.volume_forecast,
    "search_spans": oplogs.search_spans,
    "span_stats": oplogs.span_stats,
    "workflow_outcomes": oplogs.workflow_outcomes,
    "trace_report": oplogs.trace_report,
    "apply_read_receipts": notifications.apply_read_receipts,
    "notification_delivery": notifications.notification_delivery,
    "missing_events": events.missing_events,
    "shipments_after_commands": changes.shipments_after_commands,
    "patched_shipment_contacts": changes.patched_shipment_contacts,
    "stock_changed_events": ledger.stock_changed_events,
    "bought_together": sales.bought_together,
    "list_carriers": listing.list_carriers,
    "list_warehouses": listing.list_warehouses,
    "latest_feed": events.latest_feed,
    "notification_preferences": notifications.notification_preferences,
    "bulk_update_audit": changes.bulk_update_audit,
    "tracking_requests": logistics.tracking_requests,
    "carrier_load": logistics.carrier_load,
    "inventory_history": inventory.inventory_history,
    "customer_accounts": customers.customer_accounts,
    "warehouse_routes": logistics.warehouse_routes,
    "product_history": changes.product_history,
}
