from namepulse.cli import main

main()
