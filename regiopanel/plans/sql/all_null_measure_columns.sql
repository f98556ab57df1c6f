-- all_null_measure_columns: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT column_name FROM (
  SELECT 'bevolking_1_januari' AS column_name, count(bevolking_1_januari) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totale_oppervlakte' AS column_name, count(totale_oppervlakte) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totaal_verkeersterrein' AS column_name, count(totaal_verkeersterrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'spoorterrein' AS column_name, count(spoorterrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'wegverkeersterrein' AS column_name, count(wegverkeersterrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'vliegveld' AS column_name, count(vliegveld) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totaal_bebouwd_terrein' AS column_name, count(totaal_bebouwd_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'woonterrein' AS column_name, count(woonterrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca' AS column_name, count(terrein_voor_detailhandel_en_horeca) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen' AS column_name, count(terrein_voor_openbare_voorzieningen) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz' AS column_name, count(terrein_voor_sociaal_culturele_voorz) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'bedrijventerrein' AS column_name, count(bedrijventerrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein' AS column_name, count(totaal_semi_bebouwd_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'stortplaats' AS column_name, count(stortplaats) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'wrakkenopslagplaats' AS column_name, count(wrakkenopslagplaats) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'begraafplaats' AS column_name, count(begraafplaats) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'delfstofwinplaats' AS column_name, count(delfstofwinplaats) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'bouwterrein' AS column_name, count(bouwterrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'semi_verhard_overig_terrein' AS column_name, count(semi_verhard_overig_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totaal_recreatieterrein' AS column_name, count(totaal_recreatieterrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'park_en_plantsoen' AS column_name, count(park_en_plantsoen) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'sportterrein' AS column_name, count(sportterrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'volkstuin' AS column_name, count(volkstuin) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'dagrecreatief_terrein' AS column_name, count(dagrecreatief_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'verblijfsrecreatief_terrein' AS column_name, count(verblijfsrecreatief_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totaal_agrarisch_terrein' AS column_name, count(totaal_agrarisch_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'terrein_voor_glastuinbouw' AS column_name, count(terrein_voor_glastuinbouw) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'overig_agrarisch_terrein' AS column_name, count(overig_agrarisch_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein' AS column_name, count(totaal_bos_en_open_natuurlijk_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'bos' AS column_name, count(bos) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'open_droog_natuurlijk_terrein' AS column_name, count(open_droog_natuurlijk_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'open_nat_natuurlijk_terrein' AS column_name, count(open_nat_natuurlijk_terrein) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totaal_binnenwater' AS column_name, count(totaal_binnenwater) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'ijsselmeer_markermeer' AS column_name, count(ijsselmeer_markermeer) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'afgesloten_zeearm' AS column_name, count(afgesloten_zeearm) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'rijn_en_maas' AS column_name, count(rijn_en_maas) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'randmeer' AS column_name, count(randmeer) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'spaarbekken' AS column_name, count(spaarbekken) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'recreatief_binnenwater' AS column_name, count(recreatief_binnenwater) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning' AS column_name, count(binnenwater_voor_delfstofwinning) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'vloei_en_of_slibveld' AS column_name, count(vloei_en_of_slibveld) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'overig_binnenwater' AS column_name, count(overig_binnenwater) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'totaal_buitenwater' AS column_name, count(totaal_buitenwater) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'waddenzee_eems_dollard' AS column_name, count(waddenzee_eems_dollard) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'oosterschelde' AS column_name, count(oosterschelde) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'westerschelde' AS column_name, count(westerschelde) AS n, count(*) AS rows FROM municipal_land_use
  UNION ALL SELECT 'noordzee' AS column_name, count(noordzee) AS n, count(*) AS rows FROM municipal_land_use) WHERE rows > 0 AND n = 0
